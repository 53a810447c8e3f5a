-- Type curve of the region, scaled to the lateral of each well that has not produced.
WITH curves AS (
    SELECT TYPE_CURVE_REGION, MONTHS, count(GAS_MCF_1000) AS curve_wells, avg(GAS_MCF_1000) AS gas, avg(OIL_BBL_1000) AS oil
    FROM ({{well_performance}})
    GROUP BY TYPE_CURVE_REGION, MONTHS
)
SELECT p.PROPNUM, c.MONTHS, p.TYPE_CURVE_REGION, c.curve_wells,
       CASE WHEN p.EFF_LAT > 0 THEN c.gas * p.EFF_LAT / 1000 END AS forecast_gas_mcf,
       CASE WHEN p.EFF_LAT > 0 THEN c.oil * p.EFF_LAT / 1000 END AS forecast_oil_bbl
FROM prop p JOIN curves c ON p.TYPE_CURVE_REGION = c.TYPE_CURVE_REGION
WHERE NOT EXISTS (SELECT 1 FROM mon_prod m WHERE m.Aries_Prop_Num = p.PROPNUM)
