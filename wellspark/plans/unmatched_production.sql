-- Daily production whose well key matches no well in the master.
SELECT Aries_Prop_Num, count(*) AS rows, min(Prod_Dt) AS first_day, max(Prod_Dt) AS last_day,
       sum(Vol_Gas_Prod_Mcf) AS gas_prod_mcf
FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM prop p WHERE p.PROPNUM = d.Aries_Prop_Num)
GROUP BY Aries_Prop_Num
