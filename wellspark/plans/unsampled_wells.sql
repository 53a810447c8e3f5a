-- Producing wells whose completion has no gas sample at all.
SELECT p.PROPNUM, p.WELLCOMPID, min(d.Prod_Dt) AS first_day, max(d.Prod_Dt) AS last_day
FROM prop p JOIN daily d ON d.Aries_Prop_Num = p.PROPNUM
WHERE NOT EXISTS (SELECT 1 FROM gas g WHERE g.WellCompletionEKey = p.WELLCOMPID)
GROUP BY p.PROPNUM, p.WELLCOMPID
