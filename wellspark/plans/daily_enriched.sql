-- Daily volumes with well, ownership, that month's gas analysis and every
-- condensate sample of the month, numbered per well as DAYS in day order,
-- ties broken by every value that can differ; unfilled.
WITH v AS (
    SELECT Aries_Prop_Num, CAST(Prod_Dt AS DATE) AS Prod_Dt, last_day(CAST(Prod_Dt AS DATE)) AS MON_END_DATE,
           GRGAS_Mcf_Prod, GROIL_Bbl_Prod, GRGAS_Mcf_Sales, GROIL_Bbl_Sales
    FROM ({{rename_volumes}})
), j AS (
    SELECT p.API, v.Aries_Prop_Num AS PROPNUM, p.WELLCOMPID, p.LEASE, p.BUDGET_NODE, p.TYPE_CURVE_REGION,
           p.TYPE_CURVE_SUBREGION, p.LATITUDE, p.LATITUDE_BH, p.LONGITUDE, p.LONGITUDE_BH, p.FIRST_PROD,
           p.EFF_LAT, p.RSV_CAT, v.Prod_Dt, v.MON_END_DATE, v.GRGAS_Mcf_Prod, v.GROIL_Bbl_Prod,
           v.GRGAS_Mcf_Sales, v.GROIL_Bbl_Sales, i.NetRevenueInterest, i.GrossWorkingInterest,
           q.BTU, q.C2_WH, q.C3_WH, q.iC4_WH, q.nC4_WH, q.iC5_WH, q.nC5_WH, q.C6Plus_WH, q.GPM_WH, q.NGLYield_WH,
           c.SampleDate, c.Shrinkage_Factor_Stock_Tank_Liquid, c.API_Gravity_Separator_Liquid
    FROM v
    LEFT JOIN prop p ON v.Aries_Prop_Num IS NOT DISTINCT FROM p.PROPNUM
    LEFT JOIN interest i ON p.WELLCOMPID IS NOT DISTINCT FROM i.WellCompletionEKey
    LEFT JOIN ({{monthly_gas_quality}}) q
      ON p.WELLCOMPID IS NOT DISTINCT FROM q.WellCompletionEKey AND v.MON_END_DATE = q.DATE
    LEFT JOIN cond c
      ON p.WELLCOMPID IS NOT DISTINCT FROM c.WellCompletionEKey
     AND v.MON_END_DATE = last_day(CAST(c.SampleDate AS DATE))
)
SELECT *,
       CAST(row_number() OVER (PARTITION BY PROPNUM ORDER BY Prod_Dt NULLS LAST, GRGAS_Mcf_Prod NULLS LAST,
            GROIL_Bbl_Prod NULLS LAST, GRGAS_Mcf_Sales NULLS LAST, GROIL_Bbl_Sales NULLS LAST,
            NetRevenueInterest NULLS LAST, GrossWorkingInterest NULLS LAST, SampleDate NULLS LAST,
            Shrinkage_Factor_Stock_Tank_Liquid NULLS LAST, API_Gravity_Separator_Liquid NULLS LAST) AS BIGINT) AS DAYS
FROM j
