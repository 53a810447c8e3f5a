-- Each completion-month's recovered liquids under each plant's own factors.
SELECT q.WellCompletionEKey, q.DATE, p.Plant_Name AS plant, q.GPM_WH,
       q.C2_WH * p.C2_RF + q.C3_WH * p.C3_RF + q.iC4_WH * p.iC4_RF + q.nC4_WH * p.nC4_RF
     + q.iC5_WH * p.iC5_RF + q.nC5_WH * p.nC5_RF + q.C6Plus_WH * p.C6Plus_RF AS GPM_Sales,
       (q.C2_WH * p.C2_RF + q.C3_WH * p.C3_RF + q.iC4_WH * p.iC4_RF + q.nC4_WH * p.nC4_RF
     + q.iC5_WH * p.iC5_RF + q.nC5_WH * p.nC5_RF + q.C6Plus_WH * p.C6Plus_RF) / NULLIF(q.GPM_WH, 0) AS GPM_Perc
FROM ({{monthly_gas_quality}}) q CROSS JOIN plant_rf p
