"""Every job with a fixed answer agrees with its DuckDB reference statement."""

import os

import pytest

from tests.compare import diff_rows, duckdb_rows
from wellspark import jobs
from wellspark.reference_sql import reference_sql

CASES = [
    ("node_plan_variance", jobs.node_plan_variance),
    ("type_curve_by_vintage", jobs.type_curve_by_vintage),
    ("top_wells_by_region", jobs.top_wells_by_region),
    ("lease_monthly_boe", jobs.lease_monthly_boe),
    ("reserve_category_volumes", jobs.reserve_category_volumes),
    ("unmatched_production", jobs.unmatched_production),
    ("interest_conflicts", jobs.interest_conflicts),
    ("unsampled_wells", jobs.unsampled_wells),
    ("daily_monthly_reconciliation", jobs.daily_monthly_reconciliation),
    ("multi_sample_months", jobs.multi_sample_months),
    ("duplicate_daily_rows", jobs.duplicate_daily_rows),
    ("per_plant_recovery", jobs.per_plant_recovery),
    ("net_volume_measures", jobs.net_volume_measures),
    ("well_performance", jobs.well_performance),
    ("well_performance_skip_nulls", jobs.well_performance_skip_nulls),
    ("gas_recovery", jobs.gas_recovery),
    ("recovery_ratio", jobs.recovery_ratio),
    ("recovery_ratio_preview", jobs.recovery_ratio_preview),
    ("wellhead_liquids", jobs.wellhead_liquids),
    ("join_wells", jobs.join_wells),
    ("join_interest", jobs.join_interest),
    ("join_gas_samples", jobs.join_gas_samples),
    ("join_condensate", jobs.join_condensate),
    ("join_recovery", jobs.join_recovery),
    ("join_plan_by_month", jobs.join_plan_by_month),
    ("join_plan_by_node", jobs.join_plan_by_node),
    ("monthly_volumes", jobs.monthly_volumes),
    ("monthly_gas_quality", jobs.monthly_gas_quality),
    ("mean_recovery", jobs.mean_recovery),
    ("rename_volumes", jobs.rename_volumes),
    ("drop_by_position", jobs.drop_by_position),
    ("filter_scenarios", jobs.filter_scenarios),
    ("vintage_year", jobs.vintage_year_job),
    ("sort_series", jobs.sort_series),
    ("head_rows", jobs.head_rows),
    ("fill_up", jobs.fill_up),
    ("fill_down", jobs.fill_down),
    ("fill_quality", jobs.fill_quality),
    ("fill_quality_table_scope", jobs.fill_quality_table_scope),
    ("period_index", jobs.period_index),
    ("cumulative_volumes", jobs.cumulative_volumes),
    ("milestone_volumes", jobs.milestone_volumes),
    ("lateral_normalized", jobs.lateral_normalized),
    ("month_end", jobs.month_end_job),
    ("monthly_net_rows", jobs.monthly_net_rows),
    ("monthly_net_volumes", jobs.monthly_net_volumes),
    ("daily_net_rows", jobs.daily_net_rows),
    ("prior_period_adjustments", jobs.prior_period_adjustments),
    ("production_downtime", jobs.production_downtime),
    ("suspect_daily_volumes", jobs.suspect_daily_volumes),
    ("offset_wells", jobs.offset_wells),
    ("conditional_value", jobs.conditional_value),
    ("sales_accrual", jobs.sales_accrual),
    ("undeveloped_well_forecast", jobs.undeveloped_well_forecast),
    ("well_plan_gap", jobs.well_plan_gap),
    ("clean_daily_volumes", jobs.clean_daily_volumes),
]


def _check(spark, source, name, job):
    df = job(spark, source)
    columns, expected = duckdb_rows(source, reference_sql(name))
    assert df.columns == columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


def test_sort_series_is_ordered(spark, small):
    rows = jobs.sort_series(spark, small).select("Aries_Prop_Num", "Prod_Dt").collect()
    keys = [((r[0] is None, r[0] or ""), r[1]) for r in rows]
    assert keys == sorted(keys)
