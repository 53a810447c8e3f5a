-- Unbroken runs of days without production, from a calendar of every well's days since it first produced.
WITH days AS (
    SELECT Aries_Prop_Num AS well, Prod_Dt AS day,
           bool_or(coalesce(Vol_Gas_Prod_Mcf > 0 AND NOT isnan(Vol_Gas_Prod_Mcf), false)
                   OR coalesce(Vol_Oil_Prod_Bbl > 0 AND NOT isnan(Vol_Oil_Prod_Bbl), false)) AS produces
    FROM daily GROUP BY ALL
), calendar AS (
    SELECT well, unnest(generate_series(min(day), (SELECT max(Prod_Dt) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM days WHERE produces GROUP BY well
), down AS (
    SELECT c.well, c.day, d.day IS NOT NULL AS reported,
           c.day - row_number() OVER (PARTITION BY c.well ORDER BY c.day)::INTEGER AS run
    FROM calendar c LEFT JOIN days d ON c.well IS NOT DISTINCT FROM d.well AND c.day = d.day
    WHERE NOT coalesce(d.produces, false)
)
SELECT well AS Aries_Prop_Num, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       count(*) FILTER (reported) AS reported_days
FROM down GROUP BY well, run
