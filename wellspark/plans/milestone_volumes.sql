-- Each well's cumulative gas (MMcf) and oil (MBO) at months 3, 6 and 12.
SELECT PROPNUM AS Aries_Prop_Num, max(CUMGAS_3MMCF) AS CUMGAS_3MMCF, max(CUMGAS_6MMCF) AS CUMGAS_6MMCF,
       max(CUMGAS_12MMCF) AS CUMGAS_12MMCF, max(CUMOIL_3MBO) AS CUMOIL_3MBO, max(CUMOIL_6MBO) AS CUMOIL_6MBO,
       max(CUMOIL_12MBO) AS CUMOIL_12MBO
FROM ({{well_performance}})
GROUP BY PROPNUM
