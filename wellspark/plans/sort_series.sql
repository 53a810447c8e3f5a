-- All daily rows ordered by well, then day.
SELECT Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl, Vol_Gas_Sales_Mcf, Vol_Oil_Sales_Bbl, Record_Updated
FROM daily
ORDER BY Aries_Prop_Num NULLS LAST, Prod_Dt NULLS LAST
