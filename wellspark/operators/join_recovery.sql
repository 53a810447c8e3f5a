-- The monthly gas analysis with the mean recovery factors on every row.
SELECT q.*, r.* FROM ({{monthly_gas_quality}}) q CROSS JOIN ({{mean_recovery}}) r
