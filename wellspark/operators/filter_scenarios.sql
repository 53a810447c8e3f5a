-- Plan rows whose scenario is exactly Budget or Forecast, with the six plan columns.
SELECT ProductionMonthEndDate, ScenarioName, NetSalesGasMCF, NetSalesOilBBLs, NetSalesNGLBBLs, BudgetNode
FROM fcube
WHERE ScenarioName = 'Budget' OR ScenarioName = 'Forecast'
