-- The ten wells with the largest 12-month cumulative gas in each peer region.
WITH wells AS (
    SELECT PROPNUM, any_value(TYPE_CURVE_REGION) AS TYPE_CURVE_REGION,
           max(CUMGAS_12MMCF) AS CUMGAS_12MMCF, max(CUMOIL_12MBO) AS CUMOIL_12MBO
    FROM ({{well_performance}})
    GROUP BY PROPNUM
), ranked AS (
    SELECT TYPE_CURVE_REGION,
           CAST(row_number() OVER (PARTITION BY TYPE_CURVE_REGION ORDER BY CUMGAS_12MMCF DESC, PROPNUM ASC) AS BIGINT) AS rank,
           PROPNUM, CUMGAS_12MMCF, CUMOIL_12MBO
    FROM wells
    WHERE TYPE_CURVE_REGION IS NOT NULL AND CUMGAS_12MMCF IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
