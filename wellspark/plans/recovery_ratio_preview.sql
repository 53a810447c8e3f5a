-- The first six completion-months of the recovery ratios.
SELECT * FROM ({{recovery_ratio}}) ORDER BY WellCompletionEKey NULLS LAST, DATE NULLS LAST LIMIT 6
