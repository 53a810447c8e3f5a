-- Per-well monthly performance table: months on production, lateral-normalised
-- volumes, running totals (null from the first missing volume on) and the
-- cumulatives at months 3, 6 and 12.
WITH joined AS (
    SELECT p.API, m.Aries_Prop_Num AS PROPNUM, p.LEASE, p.TYPE_CURVE_REGION, p.TYPE_CURVE_SUBREGION,
           p.LATITUDE, p.LATITUDE_BH, p.LONGITUDE, p.LONGITUDE_BH, p.FIRST_PROD, p.EFF_LAT, p.RSV_CAT,
           p.ZONE, p.REGION9, m.Prod_Dt, m.Vol_Gas_Prod_Mcf, m.Vol_Oil_Prod_Bbl
    FROM mon_prod m
    LEFT JOIN prop p ON m.Aries_Prop_Num IS NOT DISTINCT FROM p.PROPNUM
), numbered AS (
    SELECT *,
           strftime(try_strptime(nullif(regexp_extract(FIRST_PROD, '^(\d{4}/\d{1,2}/\d{1,2})', 1), ''), '%Y/%m/%d'), '%Y') AS VINTAGE,
           CAST(1 AS BIGINT) AS prod,
           CAST(row_number() OVER (PARTITION BY PROPNUM ORDER BY Prod_Dt NULLS LAST, Vol_Gas_Prod_Mcf NULLS LAST, Vol_Oil_Prod_Bbl NULLS LAST) AS BIGINT) AS MONTHS
    FROM joined
), running AS (
    SELECT *,
           Vol_Gas_Prod_Mcf / NULLIF(EFF_LAT, 0) * 1000 AS GAS_MCF_1000,
           Vol_Oil_Prod_Bbl / NULLIF(EFF_LAT, 0) * 1000 AS OIL_BBL_1000,
           CASE WHEN count(Vol_Gas_Prod_Mcf) OVER w = MONTHS THEN sum(Vol_Gas_Prod_Mcf) OVER w END AS CUMGAS_MCF,
           CASE WHEN count(Vol_Oil_Prod_Bbl) OVER w = MONTHS THEN sum(Vol_Oil_Prod_Bbl) OVER w END AS CUMOIL_BBL
    FROM numbered
    WINDOW w AS (PARTITION BY PROPNUM ORDER BY MONTHS ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT API, PROPNUM, LEASE, TYPE_CURVE_REGION, TYPE_CURVE_SUBREGION, LATITUDE, LATITUDE_BH, LONGITUDE,
       LONGITUDE_BH, FIRST_PROD, EFF_LAT, RSV_CAT, ZONE, REGION9, Prod_Dt, Vol_Gas_Prod_Mcf, Vol_Oil_Prod_Bbl,
       VINTAGE, prod, MONTHS, GAS_MCF_1000, OIL_BBL_1000, CUMGAS_MCF, CUMOIL_BBL,
       max(CASE WHEN MONTHS = 3 THEN CUMGAS_MCF / 1000 END) OVER k AS CUMGAS_3MMCF,
       max(CASE WHEN MONTHS = 6 THEN CUMGAS_MCF / 1000 END) OVER k AS CUMGAS_6MMCF,
       max(CASE WHEN MONTHS = 12 THEN CUMGAS_MCF / 1000 END) OVER k AS CUMGAS_12MMCF,
       max(CASE WHEN MONTHS = 3 THEN CUMOIL_BBL / 1000 END) OVER k AS CUMOIL_3MBO,
       max(CASE WHEN MONTHS = 6 THEN CUMOIL_BBL / 1000 END) OVER k AS CUMOIL_6MBO,
       max(CASE WHEN MONTHS = 12 THEN CUMOIL_BBL / 1000 END) OVER k AS CUMOIL_12MBO
FROM running
WINDOW k AS (PARTITION BY PROPNUM)
