-- Daily rows of known wells under the master's key, each once.
WITH wells AS (
    SELECT DISTINCT PROPNUM, lower(regexp_replace(PROPNUM, '^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$', '', 'g')) AS folded FROM prop WHERE PROPNUM IS NOT NULL
), keys AS (
    SELECT DISTINCT Aries_Prop_Num AS key, lower(regexp_replace(Aries_Prop_Num, '^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$', '', 'g')) AS folded FROM daily
), matched AS (
    SELECT k.key, coalesce(max(w.PROPNUM) FILTER (w.PROPNUM = k.key), CASE WHEN count(*) = 1 THEN max(w.PROPNUM) END) AS well
    FROM keys k JOIN wells w USING (folded) GROUP BY k.key
)
SELECT DISTINCT m.well AS Aries_Prop_Num, d.* EXCLUDE (Aries_Prop_Num)
FROM daily d JOIN matched m ON d.Aries_Prop_Num = m.key
WHERE m.well IS NOT NULL
