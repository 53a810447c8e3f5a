-- Each well-month with that month's mean gas analysis of its completion.
SELECT w.PROPNUM, w.MON_END_DATE, w.WELLCOMPID, q.BTU, q.C2_WH, q.C3_WH, q.iC4_WH, q.nC4_WH, q.iC5_WH,
       q.nC5_WH, q.C6Plus_WH, q.GPM_WH, q.NGLYield_WH
FROM ({{monthly_wells}}) w
LEFT JOIN ({{monthly_gas_quality}}) q
  ON w.WELLCOMPID IS NOT DISTINCT FROM q.WellCompletionEKey AND w.MON_END_DATE = q.DATE
