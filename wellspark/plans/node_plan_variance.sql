-- Each node's monthly net sales beside its Budget and Forecast plan (mean of
-- the node's plan rows), and the differences.
WITH actual AS (
    SELECT BUDGET_NODE, MON_END_DATE, sum(NETGAS_Mcf_Shrunk_w_Ethane) AS actual_gas_mcf,
           sum(NETOIL_Bbl) AS actual_oil_bbl, sum(NETNGL_Bbl_w_Ethane) AS actual_ngl_bbl
    FROM ({{monthly_net_rows}})
    GROUP BY BUDGET_NODE, MON_END_DATE
), scenarios AS (
    SELECT * FROM (VALUES ('Budget'), ('Forecast')) t(ScenarioName)
), plan AS (
    SELECT BudgetNode, ProductionMonthEndDate, ScenarioName, avg(NetSalesGasMCF) AS plan_gas_mcf,
           avg(NetSalesOilBBLs) AS plan_oil_bbl, avg(NetSalesNGLBBLs) AS plan_ngl_bbl
    FROM fcube
    WHERE ScenarioName = 'Budget' OR ScenarioName = 'Forecast'
    GROUP BY BudgetNode, ProductionMonthEndDate, ScenarioName
)
SELECT a.BUDGET_NODE, a.MON_END_DATE, s.ScenarioName, a.actual_gas_mcf, a.actual_oil_bbl, a.actual_ngl_bbl,
       p.plan_gas_mcf, p.plan_oil_bbl, p.plan_ngl_bbl,
       a.actual_gas_mcf - p.plan_gas_mcf AS gas_diff_mcf, a.actual_oil_bbl - p.plan_oil_bbl AS oil_diff_bbl,
       a.actual_ngl_bbl - p.plan_ngl_bbl AS ngl_diff_bbl
FROM actual a CROSS JOIN scenarios s
LEFT JOIN plan p
  ON a.BUDGET_NODE IS NOT DISTINCT FROM p.BudgetNode AND a.MON_END_DATE = p.ProductionMonthEndDate
 AND s.ScenarioName = p.ScenarioName
