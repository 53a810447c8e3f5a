-- Each well-month with the Budget and Forecast plan rows of its own node and month.
SELECT w.PROPNUM, w.MON_END_DATE, w.BUDGET_NODE, f.ScenarioName, f.NetSalesGasMCF, f.NetSalesOilBBLs,
       f.NetSalesNGLBBLs
FROM ({{monthly_wells}}) w
LEFT JOIN ({{filter_scenarios}}) f
  ON w.BUDGET_NODE IS NOT DISTINCT FROM f.BudgetNode AND w.MON_END_DATE = f.ProductionMonthEndDate
