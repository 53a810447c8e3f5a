-- Mean lateral-normalised monthly volumes by peer region, vintage and month on production.
SELECT TYPE_CURVE_REGION, VINTAGE, MONTHS, count(DISTINCT PROPNUM) AS wells,
       avg(GAS_MCF_1000) AS mean_gas_mcf_1000, avg(OIL_BBL_1000) AS mean_oil_bbl_1000
FROM ({{well_performance}})
GROUP BY TYPE_CURVE_REGION, VINTAGE, MONTHS
