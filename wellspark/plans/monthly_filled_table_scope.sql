-- Monthly rows with the twelve quality columns filled across the whole table
-- in (well, DAYS) order, carrying values over well boundaries.
SELECT * REPLACE (
    coalesce(BTU, first_value(BTU IGNORE NULLS) OVER nxt, last_value(BTU IGNORE NULLS) OVER prv) AS BTU,
    coalesce(C2_WH, first_value(C2_WH IGNORE NULLS) OVER nxt, last_value(C2_WH IGNORE NULLS) OVER prv) AS C2_WH,
    coalesce(C3_WH, first_value(C3_WH IGNORE NULLS) OVER nxt, last_value(C3_WH IGNORE NULLS) OVER prv) AS C3_WH,
    coalesce(iC4_WH, first_value(iC4_WH IGNORE NULLS) OVER nxt, last_value(iC4_WH IGNORE NULLS) OVER prv) AS iC4_WH,
    coalesce(nC4_WH, first_value(nC4_WH IGNORE NULLS) OVER nxt, last_value(nC4_WH IGNORE NULLS) OVER prv) AS nC4_WH,
    coalesce(iC5_WH, first_value(iC5_WH IGNORE NULLS) OVER nxt, last_value(iC5_WH IGNORE NULLS) OVER prv) AS iC5_WH,
    coalesce(nC5_WH, first_value(nC5_WH IGNORE NULLS) OVER nxt, last_value(nC5_WH IGNORE NULLS) OVER prv) AS nC5_WH,
    coalesce(C6Plus_WH, first_value(C6Plus_WH IGNORE NULLS) OVER nxt, last_value(C6Plus_WH IGNORE NULLS) OVER prv) AS C6Plus_WH,
    coalesce(GPM_WH, first_value(GPM_WH IGNORE NULLS) OVER nxt, last_value(GPM_WH IGNORE NULLS) OVER prv) AS GPM_WH,
    coalesce(NGLYield_WH, first_value(NGLYield_WH IGNORE NULLS) OVER nxt, last_value(NGLYield_WH IGNORE NULLS) OVER prv) AS NGLYield_WH,
    coalesce(Shrinkage_Factor_Stock_Tank_Liquid, first_value(Shrinkage_Factor_Stock_Tank_Liquid IGNORE NULLS) OVER nxt, last_value(Shrinkage_Factor_Stock_Tank_Liquid IGNORE NULLS) OVER prv) AS Shrinkage_Factor_Stock_Tank_Liquid,
    coalesce(API_Gravity_Separator_Liquid, first_value(API_Gravity_Separator_Liquid IGNORE NULLS) OVER nxt, last_value(API_Gravity_Separator_Liquid IGNORE NULLS) OVER prv) AS API_Gravity_Separator_Liquid
)
FROM ({{monthly_enriched}})
WINDOW nxt AS (ORDER BY PROPNUM NULLS LAST, DAYS ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
       prv AS (ORDER BY PROPNUM NULLS LAST, DAYS ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
