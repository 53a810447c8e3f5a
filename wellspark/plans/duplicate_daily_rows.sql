-- Well-days reported more than once, with the number of distinct versions.
SELECT Aries_Prop_Num, Prod_Dt, count(*) AS rows,
       count(DISTINCT (Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl, Vol_Gas_Sales_Mcf,
                       Vol_Oil_Sales_Bbl, Record_Updated)) AS distinct_rows,
       max(Record_Updated) AS last_update
FROM daily
GROUP BY Aries_Prop_Num, Prod_Dt
HAVING count(*) >= 2
