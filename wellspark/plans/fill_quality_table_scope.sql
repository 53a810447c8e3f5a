-- The twelve quality columns filled across the whole monthly table.
SELECT PROPNUM, MON_END_DATE, DAYS, BTU, C2_WH, C3_WH, iC4_WH, nC4_WH, iC5_WH, nC5_WH, C6Plus_WH, GPM_WH, NGLYield_WH, Shrinkage_Factor_Stock_Tank_Liquid, API_Gravity_Separator_Liquid FROM ({{monthly_filled_table_scope}})
