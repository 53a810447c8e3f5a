-- Months on production: each well's monthly rows numbered from 1 by date,
-- then gas, then oil, ascending with nulls last.
SELECT Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl,
       CAST(row_number() OVER (PARTITION BY Aries_Prop_Num ORDER BY Prod_Dt NULLS LAST, Vol_Gas_Prod_Mcf NULLS LAST, Vol_Oil_Prod_Bbl NULLS LAST) AS BIGINT) AS MONTHS
FROM mon_prod
