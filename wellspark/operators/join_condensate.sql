-- Each well-month with every condensate sample of its completion in that month.
SELECT w.PROPNUM, w.MON_END_DATE, w.WELLCOMPID, c.SampleDate, c.Shrinkage_Factor_Stock_Tank_Liquid,
       c.API_Gravity_Separator_Liquid
FROM ({{monthly_wells}}) w
LEFT JOIN cond c
  ON w.WELLCOMPID IS NOT DISTINCT FROM c.WellCompletionEKey
 AND w.MON_END_DATE = last_day(CAST(c.SampleDate AS DATE))
