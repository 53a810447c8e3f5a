-- Monthly gas analysis of each well-month filled from the well's next sampled month.
SELECT PROPNUM, MON_END_DATE,
       coalesce(BTU, first_value(BTU IGNORE NULLS) OVER w) AS BTU,
       coalesce(C2_WH, first_value(C2_WH IGNORE NULLS) OVER w) AS C2_WH,
       coalesce(C3_WH, first_value(C3_WH IGNORE NULLS) OVER w) AS C3_WH,
       coalesce(iC4_WH, first_value(iC4_WH IGNORE NULLS) OVER w) AS iC4_WH,
       coalesce(nC4_WH, first_value(nC4_WH IGNORE NULLS) OVER w) AS nC4_WH,
       coalesce(iC5_WH, first_value(iC5_WH IGNORE NULLS) OVER w) AS iC5_WH,
       coalesce(nC5_WH, first_value(nC5_WH IGNORE NULLS) OVER w) AS nC5_WH,
       coalesce(C6Plus_WH, first_value(C6Plus_WH IGNORE NULLS) OVER w) AS C6Plus_WH,
       coalesce(GPM_WH, first_value(GPM_WH IGNORE NULLS) OVER w) AS GPM_WH,
       coalesce(NGLYield_WH, first_value(NGLYield_WH IGNORE NULLS) OVER w) AS NGLYield_WH
FROM ({{join_gas_samples}})
WINDOW w AS (PARTITION BY PROPNUM ORDER BY MON_END_DATE ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
