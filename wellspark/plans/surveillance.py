"""Watching wells between closes: late bookings, downtime, suspect volumes, decline forecasts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.operators.columns import PLAN_SCENARIOS
from wellspark.operators.joins import keyed_join
from wellspark.plans.performance import decline_curve_fit

PRODUCED = ("Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl")
VOLUMES = (*PRODUCED, "Vol_Gas_Sales_Mcf", "Vol_Oil_Sales_Bbl")


def prior_period_adjustments(daily: DataFrame, months_to_close: int = 1) -> DataFrame:
    """Sales booked by each month's close, and what later rows added, per well-month with late rows.

    A month closes at the end of the last day of the ``months_to_close``-th month
    after it. Rows without an update time are on time. Every row counts, also
    repeated and restated ones.
    """
    closed_on = F.last_day(F.add_months(F.trunc("Prod_Dt", "month"), months_to_close))
    late = F.coalesce(F.col("Record_Updated").cast("date") > closed_on, F.lit(False))

    def total(column: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0.0))

    return (
        daily.groupBy("Aries_Prop_Num", F.last_day("Prod_Dt").alias("MON_END_DATE"))
        .agg(
            F.count_if(late).alias("late_rows"),
            total("Vol_Gas_Sales_Mcf", ~late).alias("closed_gas_mcf"), total("Vol_Gas_Sales_Mcf", late).alias("late_gas_mcf"),
            total("Vol_Oil_Sales_Bbl", ~late).alias("closed_oil_bbl"), total("Vol_Oil_Sales_Bbl", late).alias("late_oil_bbl"),
        )
        .where("late_rows > 0")
    )


def production_downtime(daily: DataFrame) -> DataFrame:
    """Each well's longest runs of days without production, up to the latest day of the table.

    A day produces if any of its rows has positive gas or oil. Days before the
    first producing day do not count. Rows are first reduced to one per well and
    day, so a well's series is no longer than the calendar.
    """
    produces = reduce(or_, [F.coalesce((F.col(c) > 0) & ~F.isnan(c), F.lit(False)) for c in PRODUCED])
    days = daily.groupBy("Aries_Prop_Num", "Prod_Dt").agg(F.max(produces).alias("produces"))
    well = Window.partitionBy("Aries_Prop_Num")
    series = well.orderBy("Prod_Dt")
    numbered = days.withColumns({"day": F.row_number().over(series), "reported": F.count("*").over(well)}).where("produces")
    last = daily.agg(F.max("Prod_Dt").alias("last")).scalar()
    runs = numbered.withColumns({
        "first_day": F.date_add("Prod_Dt", 1),
        "next_day": F.lead("Prod_Dt").over(series),
        "reported_days": F.coalesce(F.lead("day").over(series) - 1, F.col("reported")) - F.col("day"),
    }).withColumn("last_day", F.coalesce(F.date_sub("next_day", 1), last))
    return runs.where("last_day >= first_day").select(
        "Aries_Prop_Num", "first_day", "last_day",
        (F.date_diff("last_day", "first_day") + 1).cast("long").alias("days"), F.col("reported_days").cast("long").alias("reported_days"),
    )


#: Share of a well's values, to either side of its middle, that is looked at exactly.
MIDDLE = 0.0005


def usual_volumes(daily: DataFrame) -> DataFrame:
    """``(Aries_Prop_Num, measure, usual_volume)``: exact median size of a well's volumes that are not zero.

    Approximate percentiles, which every task makes for its own rows, give a narrow
    band around the middle. Values below it are only counted, and only those within
    it are put in order, equal ones as one.
    """
    series = ("Aries_Prop_Num", "measure")
    size = F.abs("volume")
    sizes = (
        _by_measure(daily.select("Aries_Prop_Num", *VOLUMES)).where((size > 0) & ~F.isnan("volume")).select(*series, size.alias("size"))
    )
    # The error of a percentile is a rank in 1 / accuracy, a quarter of the band's half.
    band = F.percentile_approx("size", [0.5 - MIDDLE, 0.5 + MIDDLE], round(4 / MIDDLE))
    bands = sizes.groupBy(*series).agg(F.count("*").alias("known"), band.alias("band"))
    placed = keyed_join(sizes, bands, [(c, c) for c in series], "inner").where(F.col("size") <= F.col("band")[1])
    value = F.when(F.col("size") >= F.col("band")[0], F.col("size"))
    counts = placed.groupBy(*series, "known", value.alias("size")).agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(*series).orderBy(F.col("size").asc_nulls_first()))
    low, high = F.floor((F.col("known") + 1) / 2), F.floor((F.col("known") + 2) / 2)
    before = F.col("upto") - F.col("rows")
    middle = [F.max(F.when((before < place) & (F.col("upto") >= place), F.col("size"))) for place in (low, high)]
    return counts.withColumn("upto", upto).groupBy(*series).agg(((middle[0] + middle[1]) / 2).alias("usual_volume"))


def _by_measure(daily: DataFrame) -> DataFrame:
    """One row per daily row and volume column, named by ``measure``."""
    rest = [c for c in daily.columns if c not in VOLUMES]
    return daily.unpivot(rest, list(VOLUMES), "measure", "volume")


def suspect_daily_volumes(daily: DataFrame, factor: float = 100.0) -> DataFrame:
    """Daily volumes more than ``factor`` times the well's usual size of that measure."""
    usual = usual_volumes(daily).groupBy("Aries_Prop_Num").pivot("measure", list(VOLUMES)).agg(F.first("usual_volume"))
    usual = usual.withColumnsRenamed({c: f"usual_{c}" for c in VOLUMES})
    rows = keyed_join(daily.select("Aries_Prop_Num", "Prod_Dt", "Record_Updated", *VOLUMES), usual, [("Aries_Prop_Num", "Aries_Prop_Num")])
    suspects = F.filter(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("volume"), F.col(f"usual_{c}").alias("usual_volume")) for c in VOLUMES]),
        lambda x: (F.abs(x["volume"]) > x["usual_volume"] * factor) & ~F.isnan(x["volume"]),
    )
    return rows.select("Aries_Prop_Num", "Prod_Dt", "Record_Updated", F.inline(suspects))


def well_decline_forecast(prop: DataFrame, mon_prod: DataFrame, fcube: DataFrame) -> DataFrame:
    """Monthly gas each well would make if its fitted decline went on, for the plan's months after its last row.

    Null for wells without a falling fit. The plan's months are few, so they are
    put on every well as one array.
    """
    plan = fcube.where(F.col("ScenarioName").isin(*PLAN_SCENARIOS) & F.col("ProductionMonthEndDate").isNotNull())
    months = plan.agg(F.collect_set(F.last_day("ProductionMonthEndDate")).alias("months")).scalar()
    wells = mon_prod.groupBy(F.col("Aries_Prop_Num").alias("PROPNUM")).agg(F.last_day(F.max("Prod_Dt")).alias("last_month"))
    nodes = prop.groupBy("PROPNUM").agg(F.min("BUDGET_NODE").alias("BUDGET_NODE"))
    fits = decline_curve_fit(prop, mon_prod).select("PROPNUM", "qi_mcf", "decline_per_month", "peak_month")
    joined = keyed_join(keyed_join(wells, nodes, [("PROPNUM", "PROPNUM")]), fits, [("PROPNUM", "PROPNUM")])
    ahead = joined.withColumn("MON_END_DATE", F.explode(months)).where("MON_END_DATE > last_month")
    elapsed = F.months_between("MON_END_DATE", "peak_month")
    gas = F.col("qi_mcf") * F.exp(-F.col("decline_per_month") * elapsed)
    falling = (F.col("decline_per_month") >= 0) & (gas < float("inf"))
    return ahead.select("PROPNUM", "MON_END_DATE", "BUDGET_NODE", F.when(falling, gas).alias("forecast_gas_mcf"))
