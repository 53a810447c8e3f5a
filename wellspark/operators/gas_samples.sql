-- Gas samples with NaN read as null, keyed by completion and month end.
SELECT WellCompletionEKey, last_day(CAST(SampleDate AS DATE)) AS DATE,
       CASE WHEN isnan(Heating_Value_Dry) THEN NULL ELSE Heating_Value_Dry END AS hv,
       CASE WHEN isnan(Ethane_C2_Dry) THEN NULL ELSE Ethane_C2_Dry END AS c2,
       CASE WHEN isnan(Propane_C3_Dry) THEN NULL ELSE Propane_C3_Dry END AS c3,
       CASE WHEN isnan(Isobutane_iC4_Dry) THEN NULL ELSE Isobutane_iC4_Dry END AS ic4,
       CASE WHEN isnan(n_Butane_nC4_Dry) THEN NULL ELSE n_Butane_nC4_Dry END AS nc4,
       CASE WHEN isnan(Isopentane_iC5_Dry) THEN NULL ELSE Isopentane_iC5_Dry END AS ic5,
       CASE WHEN isnan(n_Pentane_nC5_Dry) THEN NULL ELSE n_Pentane_nC5_Dry END AS nc5,
       CASE WHEN isnan(Hexanes_Plus_C6Plus_Dry) THEN NULL ELSE Hexanes_Plus_C6Plus_Dry END AS c6
FROM gas
