-- Recovered share of wellhead liquids per completion and month.
SELECT WellCompletionEKey, DATE, GPM_Sales / NULLIF(GPM_WH, 0) AS GPM_Perc FROM ({{gas_recovery}})
