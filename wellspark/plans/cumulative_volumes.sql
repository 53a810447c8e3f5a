-- Running gas and oil totals per well in months-on-production order, null
-- from the first missing volume on.
SELECT PROPNUM AS Aries_Prop_Num, MONTHS, CUMGAS_MCF, CUMOIL_BBL FROM ({{well_performance}})
