-- Monthly sums of daily volumes beside the monthly production table, well by well.
WITH d AS (
    SELECT Aries_Prop_Num, MON_END_DATE, GRGAS_Mcf_Prod AS daily_gas_mcf, GROIL_Bbl_Prod AS daily_oil_bbl
    FROM ({{monthly_volumes}})
), m AS (
    SELECT Aries_Prop_Num, last_day(Prod_Dt) AS MON_END_DATE, sum(Vol_Gas_Prod_Mcf) AS monthly_gas_mcf,
           sum(Vol_Oil_Prod_Bbl) AS monthly_oil_bbl
    FROM mon_prod
    GROUP BY Aries_Prop_Num, last_day(Prod_Dt)
)
SELECT CASE WHEN d.MON_END_DATE IS NULL THEN m.Aries_Prop_Num ELSE d.Aries_Prop_Num END AS Aries_Prop_Num,
       coalesce(d.MON_END_DATE, m.MON_END_DATE) AS MON_END_DATE,
       daily_gas_mcf, daily_oil_bbl, monthly_gas_mcf, monthly_oil_bbl,
       daily_gas_mcf - monthly_gas_mcf AS gas_diff_mcf, daily_oil_bbl - monthly_oil_bbl AS oil_diff_bbl
FROM d FULL OUTER JOIN m
  ON d.Aries_Prop_Num IS NOT DISTINCT FROM m.Aries_Prop_Num AND d.MON_END_DATE = m.MON_END_DATE
