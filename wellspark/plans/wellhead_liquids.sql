-- Liquid content of every gas sample in gallons per Mcf and barrels per MMcf.
WITH s AS (
    SELECT Sample_ID, WellCompletionEKey, SampleDate,
           CASE WHEN isnan(Ethane_C2_Dry) THEN NULL ELSE Ethane_C2_Dry END
         + CASE WHEN isnan(Propane_C3_Dry) THEN NULL ELSE Propane_C3_Dry END
         + CASE WHEN isnan(Isobutane_iC4_Dry) THEN NULL ELSE Isobutane_iC4_Dry END
         + CASE WHEN isnan(n_Butane_nC4_Dry) THEN NULL ELSE n_Butane_nC4_Dry END
         + CASE WHEN isnan(Isopentane_iC5_Dry) THEN NULL ELSE Isopentane_iC5_Dry END
         + CASE WHEN isnan(n_Pentane_nC5_Dry) THEN NULL ELSE n_Pentane_nC5_Dry END
         + CASE WHEN isnan(Hexanes_Plus_C6Plus_Dry) THEN NULL ELSE Hexanes_Plus_C6Plus_Dry END AS GPM
    FROM gas
)
SELECT Sample_ID, WellCompletionEKey, SampleDate, GPM, GPM / 42 * 1000 AS NGLYield FROM s
