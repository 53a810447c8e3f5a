-- The first six daily rows in series order.
SELECT Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl, Vol_Gas_Sales_Mcf, Vol_Oil_Sales_Bbl, Record_Updated
FROM daily
ORDER BY Aries_Prop_Num NULLS LAST, Prod_Dt NULLS LAST, Record_Updated NULLS LAST, Vol_Gas_Prod_Mcf NULLS LAST,
         Vol_Oil_Prod_Bbl NULLS LAST, Vol_Gas_Sales_Mcf NULLS LAST, Vol_Oil_Sales_Bbl NULLS LAST
LIMIT 6
