-- Every well with each of its ownership rows; missing keys match each other.
SELECT p.PROPNUM, p.WELLCOMPID, i.NetRevenueInterest, i.GrossWorkingInterest
FROM prop p
LEFT JOIN interest i ON p.WELLCOMPID IS NOT DISTINCT FROM i.WellCompletionEKey
