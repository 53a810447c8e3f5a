-- Wellhead liquids per completion and sample month and what the plant
-- recovers of them under the mean recovery factors.
WITH q AS (
    SELECT WellCompletionEKey, DATE, avg(hv) AS BTU, avg(c2) AS C2_WH, avg(c3) AS C3_WH, avg(ic4) AS iC4_WH,
           avg(nc4) AS nC4_WH, avg(ic5) AS iC5_WH, avg(nc5) AS nC5_WH, avg(c6) AS C6Plus_WH,
           avg(c2 + c3 + ic4 + nc4 + ic5 + nc5 + c6) AS GPM_WH,
           avg((c2 + c3 + ic4 + nc4 + ic5 + nc5 + c6) / 42 * 1000) AS NGLYield
    FROM ({{gas_samples}})
    GROUP BY WellCompletionEKey, DATE
), s AS (
    SELECT q.*, r.*,
           C2_WH * C2_RF AS C2_Sales, C3_WH * C3_RF AS C3_Sales, iC4_WH * iC4_RF AS iC4_Sales,
           nC4_WH * nC4_RF AS nC4_Sales, iC5_WH * iC5_RF AS iC5_Sales, nC5_WH * nC5_RF AS nC5_Sales,
           C6Plus_WH * C6Plus_RF AS C6Plus_Sales
    FROM q CROSS JOIN ({{mean_recovery}}) r
)
SELECT WellCompletionEKey, DATE, BTU, C2_WH, C3_WH, iC4_WH, nC4_WH, iC5_WH, nC5_WH, C6Plus_WH, GPM_WH, NGLYield,
       C2_RF, C3_RF, iC4_RF, nC4_RF, iC5_RF, nC5_RF, C6Plus_RF,
       C2_Sales, C3_Sales, iC4_Sales, nC4_Sales, iC5_Sales, nC5_Sales, C6Plus_Sales,
       C2_Sales + C3_Sales + iC4_Sales + nC4_Sales + iC5_Sales + nC5_Sales + C6Plus_Sales AS GPM_Sales
FROM s
