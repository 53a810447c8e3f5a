-- Monthly volumes with the well's completion key and planning node.
SELECT v.Aries_Prop_Num AS PROPNUM, v.MON_END_DATE, p.WELLCOMPID, p.BUDGET_NODE
FROM ({{monthly_volumes}}) v
LEFT JOIN prop p ON v.Aries_Prop_Num IS NOT DISTINCT FROM p.PROPNUM
