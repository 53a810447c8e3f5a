-- Each well's 12-month cumulative gas beside that of its five nearest wells, by comparing all pairs.
WITH wells AS (
    SELECT PROPNUM, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon, CUMGAS_12MMCF
    FROM prop JOIN ({{milestone_volumes}}) ON Aries_Prop_Num = PROPNUM
    WHERE NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) AND CUMGAS_12MMCF IS NOT NULL
), pairs AS (
    SELECT a.PROPNUM, b.PROPNUM AS offset_propnum, a.CUMGAS_12MMCF, b.CUMGAS_12MMCF AS offset_cumgas_12mmcf,
           2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
    FROM wells a JOIN wells b ON a.PROPNUM <> b.PROPNUM
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY PROPNUM ORDER BY round(distance_km, 9), offset_propnum) AS rank FROM pairs
)
SELECT PROPNUM, rank, offset_propnum, distance_km, CUMGAS_12MMCF, offset_cumgas_12mmcf FROM ranked WHERE rank <= 5
