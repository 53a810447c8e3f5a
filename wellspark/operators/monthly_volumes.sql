-- Daily volumes summed per well and month end; an all-missing sum is 0.
SELECT Aries_Prop_Num, last_day(Prod_Dt) AS MON_END_DATE,
       coalesce(sum(Vol_Gas_Prod_Mcf), 0.0) AS GRGAS_Mcf_Prod,
       coalesce(sum(Vol_Oil_Prod_Bbl), 0.0) AS GROIL_Bbl_Prod,
       coalesce(sum(Vol_Gas_Sales_Mcf), 0.0) AS GRGAS_Mcf_Sales,
       coalesce(sum(Vol_Oil_Sales_Bbl), 0.0) AS GROIL_Bbl_Sales
FROM daily
GROUP BY Aries_Prop_Num, last_day(Prod_Dt)
