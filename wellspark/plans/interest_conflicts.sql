-- Completions with more than one ownership row.
SELECT WellCompletionEKey, count(*) AS rows,
       count(DISTINCT (NetRevenueInterest, GrossWorkingInterest)) AS distinct_rows,
       min(NetRevenueInterest) AS min_nri, max(NetRevenueInterest) AS max_nri
FROM interest
GROUP BY WellCompletionEKey
HAVING count(*) >= 2
