-- Sales booked by the end of the following month, and what later rows added, per well-month with late rows.
SELECT Aries_Prop_Num, last_day(Prod_Dt) AS MON_END_DATE, count(*) FILTER (late) AS late_rows,
       coalesce(sum(Vol_Gas_Sales_Mcf) FILTER (NOT late), 0) AS closed_gas_mcf,
       coalesce(sum(Vol_Gas_Sales_Mcf) FILTER (late), 0) AS late_gas_mcf,
       coalesce(sum(Vol_Oil_Sales_Bbl) FILTER (NOT late), 0) AS closed_oil_bbl,
       coalesce(sum(Vol_Oil_Sales_Bbl) FILTER (late), 0) AS late_oil_bbl
FROM (SELECT *, coalesce(Record_Updated >= date_trunc('month', Prod_Dt) + INTERVAL 2 MONTH, false) AS late FROM daily)
GROUP BY ALL
HAVING late_rows > 0
