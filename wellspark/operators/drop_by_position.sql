-- The recovery factor table without its first (label) column.
SELECT C2_RF, C3_RF, iC4_RF, nC4_RF, iC5_RF, nC5_RF, C6Plus_RF FROM plant_rf
