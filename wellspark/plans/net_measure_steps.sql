-- Shared steps over the filled rows (a CTE named filled): recovered liquids,
-- gas shrink (ethane's computed from propane's inputs), net gas, oil, NGL and
-- BOE, with and without ethane. Shrink factors are scf per gallon (GPA 2145-09
-- at 14.73 psia) divided by 1000.
base AS (
    SELECT f.*, r.*, CAST(1 AS BIGINT) AS prod
    FROM filled f CROSS JOIN ({{mean_recovery}}) r
), s1 AS (
    SELECT *,
           C2_WH * C2_RF AS C2_Sales,
           C3_WH * C3_RF AS C3_Sales,
           iC4_WH * iC4_RF AS iC4_Sales,
           nC4_WH * nC4_RF AS nC4_Sales,
           iC5_WH * iC5_RF AS iC5_Sales,
           nC5_WH * nC5_RF AS nC5_Sales,
           C6Plus_WH * C6Plus_RF AS C6Plus_Sales
    FROM base
), s2 AS (
    SELECT *,
           C2_Sales + C3_Sales + iC4_Sales + nC4_Sales + iC5_Sales + nC5_Sales + C6Plus_Sales AS GPM_Sales_w_Ethane,
           C3_Sales + iC4_Sales + nC4_Sales + iC5_Sales + nC5_Sales + C6Plus_Sales AS GPM_Sales_wo_Ethane
    FROM s1
), s3 AS (
    SELECT *,
           GPM_Sales_w_Ethane / 42 * 1000 AS NGLYield_Sales_w_Ethane,
           GPM_Sales_wo_Ethane / 42 * 1000 AS NGLYield_Sales_wo_Ethane,
           GRGAS_Mcf_Sales * C3_Sales * (CAST(36.30700177 AS DOUBLE) / 1000) AS C2_Shrink_Mcf,
           GRGAS_Mcf_Sales * C3_Sales * (CAST(36.30700177 AS DOUBLE) / 1000) AS C3_Shrink_Mcf,
           GRGAS_Mcf_Sales * iC4_Sales * (CAST(30.56628323 AS DOUBLE) / 1000) AS iC4_Shrink_Mcf,
           GRGAS_Mcf_Sales * nC4_Sales * (CAST(31.72759647 AS DOUBLE) / 1000) AS nC4_Shrink_Mcf,
           GRGAS_Mcf_Sales * iC5_Sales * (CAST(27.35072261 AS DOUBLE) / 1000) AS iC5_Shrink_Mcf,
           GRGAS_Mcf_Sales * nC5_Sales * (CAST(27.5941594 AS DOUBLE) / 1000) AS nC5_Shrink_Mcf,
           GRGAS_Mcf_Sales * C6Plus_Sales * (CAST(24.32372573 AS DOUBLE) / 1000) AS C6Plus_Shrink_Mcf
    FROM s2
), s4 AS (
    SELECT *,
           C2_Shrink_Mcf + C3_Shrink_Mcf + iC4_Shrink_Mcf + nC4_Shrink_Mcf + iC5_Shrink_Mcf + nC5_Shrink_Mcf + C6Plus_Shrink_Mcf AS Total_Shrink_Mcf_w_Ethane,
           C3_Shrink_Mcf + iC4_Shrink_Mcf + nC4_Shrink_Mcf + iC5_Shrink_Mcf + nC5_Shrink_Mcf + C6Plus_Shrink_Mcf AS Total_Shrink_Mcf_wo_Ethane
    FROM s3
), s5 AS (
    SELECT *,
           GRGAS_Mcf_Sales - Total_Shrink_Mcf_w_Ethane AS GRGAS_Mcf_Shrunk_w_Ethane,
           GRGAS_Mcf_Sales - Total_Shrink_Mcf_wo_Ethane AS GRGAS_Mcf_Shrunk_wo_Ethane,
           GRGAS_Mcf_Sales * NetRevenueInterest / 100 AS NETGAS_Mcf,
           GROIL_Bbl_Sales * NetRevenueInterest / 100 AS NETOIL_Bbl
    FROM s4
), s6 AS (
    SELECT *,
           NETGAS_Mcf - Total_Shrink_Mcf_w_Ethane AS NETGAS_Mcf_Shrunk_w_Ethane,
           NETGAS_Mcf - Total_Shrink_Mcf_wo_Ethane AS NETGAS_Mcf_Shrunk_wo_Ethane,
           GRGAS_Mcf_Sales / 1000 * NetRevenueInterest / 100 * NGLYield_Sales_w_Ethane AS NETNGL_Bbl_w_Ethane,
           GRGAS_Mcf_Sales / 1000 * NetRevenueInterest / 100 * NGLYield_Sales_wo_Ethane AS NETNGL_Bbl_wo_Ethane
    FROM s5
)
