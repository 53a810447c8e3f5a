-- Monthly production with well attributes; unknown wells kept, the key from production.
SELECT m.Aries_Prop_Num AS PROPNUM, m.Prod_Dt, m.Vol_Gas_Prod_Mcf, m.Vol_Oil_Prod_Bbl, p.API, p.WELLCOMPID,
       p.LEASE, p.BUDGET_NODE, p.TYPE_CURVE_REGION, p.TYPE_CURVE_SUBREGION, p.FIRST_PROD, p.EFF_LAT, p.RSV_CAT,
       p.ZONE, p.REGION9
FROM mon_prod m
LEFT JOIN prop p ON m.Aries_Prop_Num IS NOT DISTINCT FROM p.PROPNUM
