-- Completion-months with several condensate samples.
SELECT WellCompletionEKey, last_day(CAST(SampleDate AS DATE)) AS MON_END_DATE, count(*) AS samples,
       min(SampleDate) AS first_sample, max(SampleDate) AS last_sample
FROM cond
GROUP BY WellCompletionEKey, last_day(CAST(SampleDate AS DATE))
HAVING count(*) >= 2
