-- Distinct production and sample days with the last day of their month.
SELECT DISTINCT source, day, last_day(day) AS MON_END_DATE
FROM (
    SELECT 'daily' AS source, CAST(Prod_Dt AS DATE) AS day FROM daily
    UNION ALL
    SELECT 'gas' AS source, CAST(SampleDate AS DATE) AS day FROM gas
)
WHERE day IS NOT NULL
