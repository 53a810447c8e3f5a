-- Each well-month with every node's Budget and Forecast plan rows of the month.
SELECT v.Aries_Prop_Num, v.MON_END_DATE, f.ScenarioName, f.NetSalesGasMCF, f.NetSalesOilBBLs,
       f.NetSalesNGLBBLs, f.BudgetNode
FROM ({{monthly_volumes}}) v
LEFT JOIN ({{filter_scenarios}}) f ON v.MON_END_DATE = f.ProductionMonthEndDate
