-- The net-volume measures of each well-month.
SELECT PROPNUM, MON_END_DATE, DAYS, C2_Sales, C3_Sales, iC4_Sales, nC4_Sales, iC5_Sales, nC5_Sales, C6Plus_Sales, GPM_Sales_w_Ethane, GPM_Sales_wo_Ethane, NGLYield_Sales_w_Ethane, NGLYield_Sales_wo_Ethane, C2_Shrink_Mcf, C3_Shrink_Mcf, iC4_Shrink_Mcf, nC4_Shrink_Mcf, iC5_Shrink_Mcf, nC5_Shrink_Mcf, C6Plus_Shrink_Mcf, Total_Shrink_Mcf_w_Ethane, Total_Shrink_Mcf_wo_Ethane, GRGAS_Mcf_Shrunk_w_Ethane, GRGAS_Mcf_Shrunk_wo_Ethane, NETGAS_Mcf, NETOIL_Bbl, NETGAS_Mcf_Shrunk_w_Ethane, NETGAS_Mcf_Shrunk_wo_Ethane, NETNGL_Bbl_w_Ethane, NETNGL_Bbl_wo_Ethane, NETBOE_Prod_w_Ethane, NETBOE_Prod_wo_Ethane FROM ({{monthly_net_rows}})
