-- Monthly gas of months with a positive volume, else null.
SELECT Aries_Prop_Num, Prod_Dt, Vol_Gas_Prod_Mcf,
       CASE WHEN Vol_Gas_Prod_Mcf > 0 THEN Vol_Gas_Prod_Mcf END AS Producing_Gas_Mcf
FROM mon_prod
