-- One row of mean recovery factors; one missing or NaN value makes that mean null.
SELECT CASE WHEN count(CASE WHEN NOT isnan(C2_RF) THEN 1 END) = count(*) THEN avg(C2_RF) END AS C2_RF,
       CASE WHEN count(CASE WHEN NOT isnan(C3_RF) THEN 1 END) = count(*) THEN avg(C3_RF) END AS C3_RF,
       CASE WHEN count(CASE WHEN NOT isnan(iC4_RF) THEN 1 END) = count(*) THEN avg(iC4_RF) END AS iC4_RF,
       CASE WHEN count(CASE WHEN NOT isnan(nC4_RF) THEN 1 END) = count(*) THEN avg(nC4_RF) END AS nC4_RF,
       CASE WHEN count(CASE WHEN NOT isnan(iC5_RF) THEN 1 END) = count(*) THEN avg(iC5_RF) END AS iC5_RF,
       CASE WHEN count(CASE WHEN NOT isnan(nC5_RF) THEN 1 END) = count(*) THEN avg(nC5_RF) END AS nC5_RF,
       CASE WHEN count(CASE WHEN NOT isnan(C6Plus_RF) THEN 1 END) = count(*) THEN avg(C6Plus_RF) END AS C6Plus_RF
FROM plant_rf
