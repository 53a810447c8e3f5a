-- Daily rows with the twelve quality columns filled within each well:
-- the next known value first, else the previous one.
{{quality_fill_replace}}
FROM ({{daily_enriched}})
WINDOW nxt AS (PARTITION BY PROPNUM ORDER BY DAYS ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
       prv AS (PARTITION BY PROPNUM ORDER BY DAYS ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
