-- Unweighted monthly mean gas analysis per completion; GPM_WH averages only
-- samples with all seven components known.
SELECT WellCompletionEKey, DATE, BTU, C2_WH, C3_WH, iC4_WH, nC4_WH, iC5_WH, nC5_WH, C6Plus_WH, GPM_WH,
       GPM_WH / 42 * 1000 AS NGLYield_WH
FROM (
    SELECT WellCompletionEKey, DATE, avg(hv) AS BTU, avg(c2) AS C2_WH, avg(c3) AS C3_WH, avg(ic4) AS iC4_WH,
           avg(nc4) AS nC4_WH, avg(ic5) AS iC5_WH, avg(nc5) AS nC5_WH, avg(c6) AS C6Plus_WH,
           avg(c2 + c3 + ic4 + nc4 + ic5 + nc5 + c6) AS GPM_WH
    FROM ({{gas_samples}})
    GROUP BY WellCompletionEKey, DATE
)
