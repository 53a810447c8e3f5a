"""Accruals, forecasts, plan shares and corrections on cases worked by hand. All wells and volumes are made up."""

import datetime as dt
import math

import pytest

from wellspark import jobs
from wellspark.plans import corrections, planning

DAILY = (
    "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double, Vol_Oil_Prod_Bbl double, "
    "Vol_Gas_Sales_Mcf double, Vol_Oil_Sales_Bbl double, Record_Updated timestamp_ntz"
)


def _sold(well, month, gas, updated=None, oil=None):
    stamp = updated and dt.datetime(2025, updated, 5)
    return well, dt.date(2025, month, 10), None, None, gas, oil, stamp


def test_accrual_applies_the_growth_still_to_come(spark):
    daily = spark.createDataFrame([
        _sold("a", 1, 80.0, 1), _sold("a", 1, 20.0, 2), _sold("a", 1, 10.0, 3),
        _sold("b", 2, 60.0), _sold("b", 2, 40.0, 3), _sold("b", 2, math.nan, 3),
        _sold("a", 3, 50.0, 1), _sold(None, 3, None),
    ], DAILY)
    got = {(r.Aries_Prop_Num, r.MON_END_DATE.month): r for r in planning.sales_accrual(daily).collect()}
    # From the first month to the next: 200 / 140. From there on: 110 / 100, seen in January alone.
    first, second = 200 / 140, 1.1
    assert got["a", 1].expected_gas_mcf == got["a", 1].known_gas_mcf == 110
    assert got["b", 2].known_gas_mcf == 100 and got["b", 2].expected_gas_mcf == pytest.approx(100 * second)
    assert got["a", 3].expected_gas_mcf == pytest.approx(50 * first * second)
    assert got[None, 3].expected_gas_mcf == 0 and got["a", 3].expected_oil_bbl == 0
    assert planning.sales_accrual(daily.limit(0)).collect() == []


def test_accrual_counts_months_whose_first_rows_came_late(spark):
    daily = spark.createDataFrame([_sold("a", 1, 100.0, 2), _sold("a", 2, 50.0, 2), _sold("a", 3, 10.0, 3)], DAILY)
    got = {r.MON_END_DATE.month: r.expected_gas_mcf for r in planning.sales_accrual(daily).collect()}
    # January had nothing at first and 100 a month later; February had 50 both times.
    assert got == {1: 100, 2: 50, 3: pytest.approx(10 * 150 / 50)}


def test_forecast_scales_the_regions_curve(spark):
    prop = spark.createDataFrame(
        [("new", "north", 2000.0), ("short", "north", 0.0), ("alone", "south", 5000.0), ("none", None, 5000.0), ("old", "north", 1000.0)],
        "PROPNUM string, TYPE_CURVE_REGION string, EFF_LAT double",
    )
    produced = spark.createDataFrame([("old",), (None,), ("NEW",)], "Aries_Prop_Num string")
    performance = spark.createDataFrame(
        [("north", 1, 10.0, None), ("north", 1, 30.0, None), ("north", 1, math.nan, None), ("north", 2, None, 4.0), (None, 1, 9.0, 9.0)],
        "TYPE_CURVE_REGION string, MONTHS int, GAS_MCF_1000 double, OIL_BBL_1000 double",
    )
    got = sorted(tuple(r) for r in planning.undeveloped_well_forecast(prop, produced, performance).collect())
    assert got == [
        ("new", 1, "north", 2, 40.0, None), ("new", 2, "north", 0, None, 8.0),
        ("short", 1, "north", 2, None, None), ("short", 2, "north", 0, None, None),
    ]


def _net_rows(spark, rows):
    columns = ", ".join(f"{c} double" for c in planning.NET_VOLUMES.values())
    return spark.createDataFrame([(w, n, dt.date(2025, m, 28) if m == 2 else dt.date(2025, m, 31), *v) for w, n, m, v in rows],
                                 f"PROPNUM string, BUDGET_NODE string, MON_END_DATE date, {columns}")


def test_plan_is_shared_by_earlier_volumes(spark):
    rows = _net_rows(spark, [
        ("a", "n", 1, (30.0, 1.0, None)), ("b", "n", 1, (10.0, -5.0, None)), (None, None, 1, (7.0, 7.0, 7.0)),
        ("b", "n", 2, (20.0, None, None)), ("b", "n", 2, (1.0, None, None)),
    ])
    fcube = spark.createDataFrame(
        [("n", dt.date(2025, 2, 28), "Budget", 100.0, 50.0, 10.0), ("n", dt.date(2025, 1, 31), "Budget", 100.0, 50.0, 10.0)],
        "BudgetNode string, ProductionMonthEndDate date, ScenarioName string, "
        "NetSalesGasMCF double, NetSalesOilBBLs double, NetSalesNGLBBLs double",
    )
    result = planning.well_plan_gap(rows, fcube)
    got = {(r.PROPNUM, r.MON_END_DATE.month): r for r in result.where("ScenarioName = 'Budget'").collect()}
    assert set(got) == {("a", 1), ("b", 1), (None, 1), ("a", 2), ("b", 2)}
    assert got["a", 1].plan_gas_mcf is None and got["a", 1].gas_diff_mcf is None
    stopped, grown = got["a", 2], got["b", 2]
    assert (stopped.actual_gas_mcf, stopped.plan_gas_mcf, stopped.gas_diff_mcf) == (0, 75, -75)
    assert (grown.actual_gas_mcf, grown.plan_gas_mcf, grown.gas_diff_mcf) == (21, 25, -4)
    assert (stopped.plan_oil_bbl, grown.plan_oil_bbl, grown.actual_oil_bbl, grown.oil_diff_bbl) == (50, 0, None, None)
    assert stopped.plan_ngl_bbl is None
    assert result.where("ScenarioName = 'Forecast'").count() == 5


def test_known_shares_add_up_to_the_plan(spark, small):
    gaps = jobs.well_plan_gap(spark, small).groupBy("BUDGET_NODE", "MON_END_DATE", "ScenarioName").sum("plan_gas_mcf").collect()
    plans = {tuple(r)[:3]: r.plan_gas_mcf for r in jobs.node_plan_variance(spark, small).collect()}
    known = [r for r in gaps if r[3] is not None]
    assert known and all(math.isclose(r[3], plans[tuple(r)[:3]], rel_tol=1e-9) for r in known)


def test_daily_keys_are_repaired_or_quarantined(spark):
    prop = spark.createDataFrame([("LX7",), ("Twin",), ("TWIN",), (None,)], "PROPNUM string")
    keys = ["LX7", " lx7", "lx7 \t", "LX7", "twin", "TWIN", "gone", "gone", None, ""]
    daily = spark.createDataFrame([(k, dt.date(2025, 1, 1), 1.0, None, None, None, None) for k in keys], DAILY)
    clean, quarantine = corrections.clean_daily_volumes(daily, prop)
    assert sorted(r.Aries_Prop_Num for r in clean.collect()) == ["LX7", "TWIN"]
    assert sorted((r.reason, r.Aries_Prop_Num or "") for r in quarantine.collect()) == [
        ("ambiguous_well", "twin"), ("missing_key", ""), ("unknown_well", ""), ("unknown_well", "gone"), ("unknown_well", "gone"),
    ]
    again, none = corrections.clean_daily_volumes(clean, prop)
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect())) and none.isEmpty()


def test_changes_between_net_volumes(spark):
    same, gone, new = ("s", "n", 1, (1.0, 2.0, None)), ("g", "n", 1, (1.0, None, None)), (None, "n", 1, (3.0, 3.0, 3.0))
    old = _net_rows(spark, [same, gone, ("c", "n", 1, (1.0, 1.0, None)), ("t", "n", 1, (1.0, 1.0, 1.0))])
    now = _net_rows(spark, [same, new, ("c", "n", 1, (1.0, 1.0, 0.0)), ("t", "n", 1, (1.0005, 1.0, 1.0))])
    rows = {r.PROPNUM: r for r in corrections.volume_changes(old, now).collect()}
    assert {k: r.change for k, r in rows.items()} == {"g": "removed", None: "added", "c": "changed"}
    assert (rows["g"].old_gas_mcf, rows["g"].new_gas_mcf, rows["c"].old_ngl_bbl, rows["c"].new_ngl_bbl) == (1, None, None, 0)
    back = {r.PROPNUM: r.change for r in corrections.volume_changes(now, old).collect()}
    assert back == {"g": "added", None: "removed", "c": "changed"}
    assert corrections.volume_changes(old, old).isEmpty()
