"""Small hand-built cases with answers worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wellspark import jobs
from wellspark.functions.dates import month_end, vintage_year
from wellspark.functions.measures import lateral_normalized, net_volume_measures, recovery_ratio
from wellspark.operators.aggregates import mean_recovery, monthly_gas_quality, monthly_volumes
from wellspark.operators.columns import filter_scenarios
from wellspark.operators.joins import join_interest, join_plan_by_month, join_plan_by_node, join_wells
from wellspark.operators.sequence import ordered_scan
from wellspark.plans.performance import well_performance
from wellspark.plans.surveillance import well_decline_forecast
from wellspark.sources.tables import clean_name, cleaned_names

D = dt.date


def test_fill_down_demo(spark):
    rows = [(m, 2000.0 if m == 1 else None) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "Month bigint, Year double")
    down = ordered_scan(df, None, ["Month"], fill_down=["Year"]).orderBy("Month").collect()
    assert [r.Year for r in down] == [2000.0] * 12
    up = ordered_scan(df, None, ["Month"], fill_up=["Year"]).orderBy("Month").collect()
    assert [r.Year for r in up] == [2000.0] + [None] * 11


FILL_INPUT = [("A", 1, None), ("A", 2, 10.0), ("A", 3, None), ("A", 4, 20.0), ("A", 5, None),
              ("B", 1, None), ("C", 1, 30.0), ("C", 2, None)]


def test_fill_within_each_well(spark):
    df = spark.createDataFrame(FILL_INPUT, "w string, p bigint, v double")
    out = ordered_scan(df, "w", ["p"], fill_up_then_down=["v"]).collect()
    got = {(r.w, r.p): r.v for r in out}
    assert got == {("A", 1): 10.0, ("A", 2): 10.0, ("A", 3): 20.0, ("A", 4): 20.0, ("A", 5): 20.0,
                   ("B", 1): None, ("C", 1): 30.0, ("C", 2): 30.0}


def test_fill_across_the_table(spark):
    df = spark.createDataFrame(FILL_INPUT, "w string, p bigint, v double")
    out = ordered_scan(df, None, ["w", "p"], fill_up_then_down=["v"]).collect()
    got = {(r.w, r.p): r.v for r in out}
    assert got[("A", 5)] == 30.0 and got[("B", 1)] == 30.0 and got[("C", 2)] == 30.0


PROP_SCHEMA = (
    "PROPNUM string, API string, WELLCOMPID bigint, LEASE string, BUDGET_NODE string, TYPE_CURVE_REGION string, "
    "TYPE_CURVE_SUBREGION string, LATITUDE double, LATITUDE_BH double, LONGITUDE double, LONGITUDE_BH double, "
    "FIRST_PROD string, EFF_LAT double, RSV_CAT string, ZONE string, REGION9 string"
)


def _prop(spark, rows):
    full = [(p, None, c, None, node, None, None, None, None, None, None, fp, lat, None, None, None)
            for p, c, node, fp, lat in rows]
    return spark.createDataFrame(full, PROP_SCHEMA)


def test_running_totals_and_milestones(spark):
    prop = _prop(spark, [("W", 1, "N", "2019/1/15", 5000.0)])
    mon = spark.createDataFrame(
        [("W", D(2020, 1, 31), 3000.0, 500.0), ("W", D(2020, 2, 29), 2000.0, None),
         ("W", D(2020, 4, 30), 0.0, 300.0), ("W", D(2020, 5, 31), 1000.0, 200.0)],
        "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double, Vol_Oil_Prod_Bbl double",
    )
    rows = well_performance(prop, mon).orderBy("MONTHS").collect()
    assert [r.MONTHS for r in rows] == [1, 2, 3, 4]
    assert [r.GAS_MCF_1000 for r in rows] == [600.0, 400.0, 0.0, 200.0]
    assert [r.CUMGAS_MCF for r in rows] == [3000.0, 5000.0, 5000.0, 6000.0]
    assert [r.CUMOIL_BBL for r in rows] == [500.0, None, None, None]
    assert all(r.CUMGAS_3MMCF == 5.0 and r.CUMOIL_3MBO is None and r.CUMGAS_6MMCF is None for r in rows)
    assert rows[0].VINTAGE == "2019"
    skip = well_performance(prop, mon, skip_nulls=True).collect()
    assert all(math.isclose(r.CUMOIL_3MBO, 0.8) for r in skip)


def test_monthly_sums_treat_all_missing_as_zero(spark):
    daily = spark.createDataFrame(
        [("W", D(2020, 1, 1), 5.0), ("W", D(2020, 1, 2), None), ("W", D(2020, 1, 3), 7.0),
         ("W", D(2020, 2, 1), None), ("W", D(2020, 2, 2), None)],
        "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double",
    ).withColumns({"Vol_Oil_Prod_Bbl": F.lit(None).cast("double"), "Vol_Gas_Sales_Mcf": F.lit(1.0),
                   "Vol_Oil_Sales_Bbl": F.lit(1.0)})
    got = {r.MON_END_DATE: r.GRGAS_Mcf_Prod for r in monthly_volumes(daily).collect()}
    assert got == {D(2020, 1, 31): 12.0, D(2020, 2, 29): 0.0}


def test_sample_averaging(spark):
    # Two made-up samples in one month: all components 1; all 3 with hexanes missing.
    cols = ["Ethane_C2_Dry", "Propane_C3_Dry", "Isobutane_iC4_Dry", "n_Butane_nC4_Dry", "Isopentane_iC5_Dry",
            "n_Pentane_nC5_Dry", "Hexanes_Plus_C6Plus_Dry", "Heating_Value_Dry"]
    gas = spark.createDataFrame(
        [(1, dt.datetime(2020, 3, 1), *([1.0] * 7), 1000.0), (1, dt.datetime(2020, 3, 20), *([3.0] * 6), float("nan"), 1100.0)],
        "WellCompletionEKey bigint, SampleDate timestamp_ntz, " + ", ".join(f"{c} double" for c in cols),
    )
    r = monthly_gas_quality(gas).first()
    assert r.DATE == D(2020, 3, 31)
    assert (r.C2_WH, r.C6Plus_WH, r.GPM_WH) == (2.0, 1.0, 7.0)


def test_mean_recovery_spoilt_by_a_gap(spark):
    rf = spark.createDataFrame([("a", 0.5, 0.5), ("b", 1.0, None)], "Plant string, C2_RF double, C3_RF double")
    r = mean_recovery(rf).first()
    assert r.C2_RF == 0.75 and r.C3_RF is None


def test_unknown_wells_keep_their_key(spark):
    prop = _prop(spark, [("A", 1, "N", None, None), ("B", 2, "N", None, None)])
    fact = spark.createDataFrame([("A", 1.0), ("C", 2.0)], "Aries_Prop_Num string, v double")
    rows = {r.PROPNUM: r.WELLCOMPID for r in join_wells(fact, prop, ["PROPNUM", "WELLCOMPID"]).collect()}
    assert rows == {"A": 1, "C": None}


def test_null_keys_match_unless_strict(spark):
    wells = spark.createDataFrame([("X", None)], "PROPNUM string, WELLCOMPID bigint")
    interest = spark.createDataFrame(
        [(None, 80.0, 100.0)], "WellCompletionEKey bigint, NetRevenueInterest double, GrossWorkingInterest double"
    )
    assert join_interest(wells, interest).first().NetRevenueInterest == 80.0
    assert join_interest(wells, interest, match_nulls=False).first().NetRevenueInterest is None


def test_plan_joins(spark):
    rows = [(D(2020, 1, 31), s, 1.0, 1.0, 1.0, n) for n in ("N1", "N2", "N3") for s in ("Budget", "Forecast", "Actual")]
    fcube = spark.createDataFrame(
        rows, "ProductionMonthEndDate date, ScenarioName string, NetSalesGasMCF double, NetSalesOilBBLs double, "
        "NetSalesNGLBBLs double, BudgetNode string",
    )
    fact = spark.createDataFrame([("W", D(2020, 1, 31), "N1")], "PROPNUM string, MON_END_DATE date, BUDGET_NODE string")
    assert join_plan_by_month(fact, fcube).count() == 6
    assert join_plan_by_node(fact, fcube).count() == 2


def test_scenarios_match_exactly(spark):
    fcube = spark.createDataFrame(
        [(D(2020, 1, 31), s, 1.0, 1.0, 1.0, "N") for s in ("Budget", "Forecast", "budget", "Actual", None, "Budget ")],
        "ProductionMonthEndDate date, ScenarioName string, NetSalesGasMCF double, NetSalesOilBBLs double, "
        "NetSalesNGLBBLs double, BudgetNode string",
    )
    assert sorted(r.ScenarioName for r in filter_scenarios(fcube).collect()) == ["Budget", "Forecast"]


def test_month_end_and_vintage(spark):
    df = spark.createDataFrame([(D(2020, 2, 1),), (D(2020, 2, 29),), (D(2019, 12, 31),)], "d date")
    assert [r[0] for r in df.select(month_end("d")).collect()] == [D(2020, 2, 29), D(2020, 2, 29), D(2019, 12, 31)]
    ts = spark.createDataFrame([(dt.datetime(2020, 3, 1, 0, 0),)], "t timestamp_ntz")
    assert ts.select(month_end("t")).first()[0] == D(2020, 3, 31)
    texts = ["2016/03/07", "2016/3/7", "2016/03/07 10:00", "2016-03-07", "2016/02/30", "unknown", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(vintage_year("s")).collect()] == ["2016"] * 3 + [None] * 5


def test_lateral_zero_or_missing_gives_null(spark):
    df = spark.createDataFrame([(100.0, 10.0, 0.0), (100.0, 10.0, None)],
                               "Vol_Gas_Prod_Mcf double, Vol_Oil_Prod_Bbl double, EFF_LAT double")
    assert all(r.GAS_MCF_1000 is None and r.OIL_BBL_1000 is None for r in lateral_normalized(df).collect())


def test_column_name_cleanup():
    assert [clean_name(n) for n in ["Vol Gas Prod (Mcf)", "n-Butane", "x-y/z %", "a.b (c)", "C2 RF"]] == [
        "Vol_Gas_Prod_Mcf", "nButane", "xy_z_", "a.b_c", "C2_RF"]
    with pytest.raises(ValueError, match="'a b'.*'a/b'"):
        cleaned_names("t", ["a b", "a/b"])


def test_decline_forecast_continues_the_curve(spark):
    """Missing, null, zero and repeated months change nothing; a rising well and one with a single month get nulls."""
    months = [(y, m) for y in (2022, 2023) for m in range(1, 13)]
    end = lambda y, m: D(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)
    falling = [("A", end(*ym), {4: None, 5: 0.0}.get(t, 900 * math.exp(-0.03 * t))) for t, ym in enumerate(months) if t != 7]
    rising = [("B", end(*ym), 100.0 + t) for t, ym in enumerate(months)]
    mon = spark.createDataFrame(
        [*falling, *falling[10:], *rising, ("C", D(2023, 12, 1), 5.0)], "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double"
    )
    prop = spark.createDataFrame([("A", "N1 ", "R")], "PROPNUM string, BUDGET_NODE string, TYPE_CURVE_REGION string")
    plan = [(D(2023, 12, 31), "Budget"), (D(2024, 1, 31), "Budget"), (D(2024, 2, 29), "Forecast"), (D(2024, 2, 29), "Budget"), (D(2024, 3, 31), "budget")]
    fcube = spark.createDataFrame(plan, "ProductionMonthEndDate date, ScenarioName string")
    got = {(r.PROPNUM, r.MON_END_DATE): (r.BUDGET_NODE, r.forecast_gas_mcf) for r in well_decline_forecast(prop, mon, fcube).collect()}
    assert set(got) == {(w, d) for w in "ABC" for d in (D(2024, 1, 31), D(2024, 2, 29))}
    for t, day in ((24, D(2024, 1, 31)), (25, D(2024, 2, 29))):
        assert got["A", day] == ("N1 ", pytest.approx(900 * math.exp(-0.03 * t), rel=1e-6))
        assert got["B", day] == got["C", day] == (None, None)


def test_selected_columns_of_every_table(spark, small):
    got = jobs.select_columns(spark, small)
    for name, column in {"prop": "EFF_LAT", "daily": "Vol_Gas_Sales_Mcf", "interest": "NetRevenueInterest", "gas": "Ethane_C2_Dry",
                         "cond": "API_Gravity_Separator_Liquid", "fcube": "NetSalesGasMCF"}.items():
        stored = spark.read.parquet(f"{small}/{name}.parquet").agg(F.count("*"), F.sum(column)).first()
        assert tuple(got.where(F.col("table") == name).agg(F.count("*"), F.sum(column)).first()) == pytest.approx(tuple(stored))
    assert not {"ZONE", "REGION9", "Sample_ID", "Record_Updated"} & set(got.columns)


def test_derived_columns_of_every_table(spark, small):
    rows = jobs.derive_columns(spark, small).collect()
    assert {r.table for r in rows} == {"prop", "daily", "mon_prod", "gas"}
    for r in rows:
        if r.table == "gas":
            parts = [r.Ethane_C2_Dry, r.Propane_C3_Dry, r.Isobutane_iC4_Dry, r.n_Butane_nC4_Dry, r.Isopentane_iC5_Dry, r.n_Pentane_nC5_Dry, r.Hexanes_Plus_C6Plus_Dry]
            assert r.NGLYield == (None if None in parts else pytest.approx(sum(parts) / 42 * 1000, nan_ok=True))
        elif r.table == "prop":
            assert r.VINTAGE is None or r.VINTAGE in str(r.FIRST_PROD)
        else:
            gas, oil = r.Vol_Gas_Prod_Mcf, r.Vol_Oil_Prod_Bbl
            assert r.prod == 1 and r.GOR_Mcf_per_Bbl == (pytest.approx(gas / oil) if gas and gas > 0 and oil else None)
