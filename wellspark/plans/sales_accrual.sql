-- Known sales per well-month, and those expected once all late rows have arrived.
WITH rows_ AS (
    SELECT year(Prod_Dt) * 12 + month(Prod_Dt) AS produced,
           greatest(year(Prod_Dt) * 12 + month(Prod_Dt), year(Record_Updated) * 12 + month(Record_Updated)) AS arrived,
           sum(Vol_Gas_Sales_Mcf) FILTER (NOT isnan(Vol_Gas_Sales_Mcf)) AS gas,
           sum(Vol_Oil_Sales_Bbl) FILTER (NOT isnan(Vol_Oil_Sales_Bbl)) AS oil
    FROM daily GROUP BY ALL
), present AS (
    SELECT max(arrived) AS now, max(arrived) - min(produced) AS oldest FROM rows_
), ages AS (
    SELECT unnest(range(0, oldest + 1)) AS k FROM present
), known AS (
    SELECT produced, k, coalesce(sum(gas) FILTER (arrived - produced <= k), 0) AS gas,
           coalesce(sum(oil) FILTER (arrived - produced <= k), 0) AS oil
    FROM rows_ CROSS JOIN ages GROUP BY produced, k
), growth AS (
    SELECT a.k, coalesce(sum(b.gas) / nullif(sum(a.gas), 0), 1) AS gas, coalesce(sum(b.oil) / nullif(sum(a.oil), 0), 1) AS oil
    FROM known a JOIN known b ON a.produced = b.produced AND b.k = a.k + 1 CROSS JOIN present
    WHERE a.produced <= now - (a.k + 1)
    GROUP BY a.k
), factors AS (
    SELECT ages.k, coalesce(product(g.gas), 1) AS gas, coalesce(product(g.oil), 1) AS oil
    FROM ages LEFT JOIN growth g ON g.k >= ages.k GROUP BY ages.k
)
SELECT m.Aries_Prop_Num, m.MON_END_DATE, m.GRGAS_Mcf_Sales AS known_gas_mcf, m.GRGAS_Mcf_Sales * f.gas AS expected_gas_mcf,
       m.GROIL_Bbl_Sales AS known_oil_bbl, m.GROIL_Bbl_Sales * f.oil AS expected_oil_bbl
FROM ({{monthly_volumes}}) m CROSS JOIN present p
JOIN factors f ON f.k = p.now - (year(m.MON_END_DATE) * 12 + month(m.MON_END_DATE))
