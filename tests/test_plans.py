"""The physical plans avoid the slow and unbalanced shapes."""

import re

from wellspark import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_net_volumes_plan(spark, small):
    df = jobs.monthly_net_volumes(spark, small)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The rows are read from the inputs, never from a copy of the joined table,
    # and no exchange gathers a whole well's rows into one task.
    assert all(f.split("/")[-1].endswith(".parquet") and "/sf0.001/" in f for f in df.inputFiles())
    assert not re.search(r"hashpartitioning\(PROPNUM#", plan)


def test_later_column_choices_reach_the_input(spark, small):
    df = jobs.well_performance(spark, small)
    assert "CartesianProduct" not in _plan(df)
    narrow = _plan(df.select("PROPNUM", "MONTHS"))
    assert "Vol_Gas_Prod_Mcf" in _plan(df) and "EFF_LAT" not in narrow and "LATITUDE" not in narrow


def test_daily_plan_has_no_python(spark, small):
    plan = _plan(jobs.daily_net_volumes(spark, small))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_daily_plan_join_expands_after_one_to_one_join(spark, small):
    # The plan rows of a month are attached as one array and exploded, so the
    # measures are computed once per daily row, not once per plan row.
    plan = _plan(jobs.daily_net_volumes(spark, small))
    assert "Generate explode" in plan or "Generate " in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_daily_rows_are_shuffled_once_without_quality(spark, small):
    # What is the same for all days of a month joins them after their only shuffle.
    lines = _plan(jobs.daily_net_rows(spark, small)).splitlines()
    shuffled = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line and "GROIL_Bbl_Sales" in below]
    assert len(shuffled) == 1
    assert "LATITUDE" not in shuffled[0] and "BTU" not in shuffled[0]
