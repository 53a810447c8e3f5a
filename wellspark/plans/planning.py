"""Looking ahead: sales still to be booked, wells still to be drilled, wells behind a node's plan."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.measures import no_nan
from wellspark.operators.aggregates import monthly_volumes
from wellspark.operators.joins import keyed_join
from wellspark.plans.reports import node_plan_variance, volume_sum
from wellspark.sources.storage import checkpointed, stored

#: Sales volumes by the name they have in the accrual.
SOLD = {"gas_mcf": "Vol_Gas_Sales_Mcf", "oil_bbl": "Vol_Oil_Sales_Bbl"}

#: Net volumes by the name they have beside the plan.
NET_VOLUMES = {"gas_mcf": "NETGAS_Mcf_Shrunk_w_Ethane", "oil_bbl": "NETOIL_Bbl", "ngl_bbl": "NETNGL_Bbl_w_Ethane"}


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date)


def _completion(bookings: DataFrame, present: Column) -> DataFrame:
    """``(age, gas_mcf, oil_bbl)``: final sales of a month over those known at that age.

    ``bookings`` has the sales per month ``produced`` and month ``arrived``. What
    was known of each month at every age gives the growth from one age to the
    next, over all months old enough to show it; the growths still to come are
    multiplied. All tables here have a row per month, or per month and age.
    """
    aged = bookings.select("produced", (present - F.col("produced")).alias("reach"), (F.col("arrived") - F.col("produced")).alias("age"), *SOLD)
    # Every month starts at age 0, also when its first row came later.
    starts = aged.select("produced", "reach", F.lit(0).alias("age"), *[F.lit(0.0).alias(s) for s in SOLD]).distinct()
    steps = aged.union(starts).groupBy("produced", "reach", "age").agg(*[F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in SOLD])
    by_age = Window.partitionBy("produced").orderBy("age")
    known = steps.select(
        "reach", "age", F.coalesce(F.lead("age").over(by_age) - 1, F.col("reach")).alias("until"), *[F.sum(s).over(by_age).alias(s) for s in SOLD]
    ).select("reach", F.explode(F.sequence("age", "until")).alias("age"), *SOLD)
    sums = known.groupBy("age").agg(
        *[F.sum(F.when(F.col("age") < F.col("reach"), F.col(s))).alias(f"{s}_before") for s in SOLD],
        *[F.sum(s).alias(f"{s}_after") for s in SOLD],
    )
    ages = Window.orderBy("age")
    growth = sums.select("age", *[
        F.coalesce(F.try_divide(F.lead(f"{s}_after").over(ages), F.col(f"{s}_before")), F.lit(1.0)).alias(s) for s in SOLD
    ])
    to_come = Window.orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return growth.select("age", *[F.product(s).over(to_come).alias(s) for s in SOLD])


def sales_accrual(daily: DataFrame) -> DataFrame:
    """Known and expected final sales of every well-month.

    A row arrives in the month of its update time, or in its own month if that
    is missing or earlier; the latest arrival is the present. A month as far from
    the present as none before it is taken as complete. Null and NaN volumes are
    skipped; repeated and restated rows each count. An empty table gives no rows.
    """
    daily = daily.withColumns({s: no_nan(s) for s in SOLD.values()})
    produced = _month_number("Prod_Dt")
    bookings = checkpointed(
        daily.groupBy(produced.alias("produced"), F.greatest(produced, _month_number("Record_Updated")).alias("arrived"))
        .agg(*[F.sum(volume).alias(s) for s, volume in SOLD.items()])
    )
    present = bookings.agg(F.max("arrived")).scalar()
    factors = _completion(bookings, present).select("age", *[F.col(s).alias(f"{s}_factor") for s in SOLD])
    wells = monthly_volumes(daily).select(
        "Aries_Prop_Num", "MON_END_DATE", (present - _month_number("MON_END_DATE")).alias("age"),
        F.col("GRGAS_Mcf_Sales").alias("gas_mcf"), F.col("GROIL_Bbl_Sales").alias("oil_bbl"),
    )
    # One row per month of the calendar, whatever the number of wells.
    expected = wells.join(F.broadcast(factors), "age", "left")
    pairs = [(F.col(s).alias(f"known_{s}"), (F.col(s) * F.coalesce(f"{s}_factor", F.lit(1.0))).alias(f"expected_{s}")) for s in SOLD]
    return expected.select("Aries_Prop_Num", "MON_END_DATE", *[c for pair in pairs for c in pair])


def undeveloped_well_forecast(prop: DataFrame, mon_prod: DataFrame, performance: DataFrame) -> DataFrame:
    """Monthly gas and oil of wells without production, from their region's type curve.

    The curve is the mean volume per 1000 ft of lateral in each month on production,
    scaled to the well's lateral. Wells of no region, or of one without production,
    get no rows; without a positive lateral the volumes are null.
    """
    gas, oil = no_nan("GAS_MCF_1000"), no_nan("OIL_BBL_1000")
    curves = performance.where(F.col("TYPE_CURVE_REGION").isNotNull()).groupBy("TYPE_CURVE_REGION", "MONTHS").agg(
        F.count(gas).alias("curve_wells"), F.avg(gas).alias("gas"), F.avg(oil).alias("oil")
    )
    producing = mon_prod.select(F.col("Aries_Prop_Num").alias("PROPNUM")).distinct()
    planned = prop.select("PROPNUM", "TYPE_CURVE_REGION", "EFF_LAT").join(producing, "PROPNUM", "left_anti")
    lateral = no_nan("EFF_LAT")
    thousands = F.when(lateral > 0, lateral / 1000.0)
    return planned.join(curves, "TYPE_CURVE_REGION").select(
        "PROPNUM", F.col("MONTHS").cast("long").alias("MONTHS"), "TYPE_CURVE_REGION", "curve_wells",
        (F.col("gas") * thousands).alias("forecast_gas_mcf"), (F.col("oil") * thousands).alias("forecast_oil_bbl"),
    )


def well_plan_gap(rows: DataFrame, fcube: DataFrame, history: int = 12) -> DataFrame:
    """Each well's monthly net volumes beside its share of the node's plan.

    A node's plan is shared in proportion to what its wells delivered in the
    ``history`` calendar months before; missing and negative totals weigh nothing,
    and if no well has any, the shares are null. Wells that delivered before but
    have no rows in a month are listed with zero volumes.
    """
    month, well = "MON_END_DATE", ("PROPNUM", "BUDGET_NODE")
    wells = stored(rows.groupBy(*well, month).agg(*[volume_sum(rows, c).alias(c) for c in NET_VOLUMES.values()]))
    # A month counts for itself and as history of the months after it.
    ahead = F.col("ahead")
    weighed = (
        wells.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(history))))
        .groupBy(*well, F.last_day(F.add_months(month, ahead)).alias(month))
        .agg(
            F.max(ahead == 0).alias("reported"),
            *[F.sum(F.when(ahead == 0, F.col(c))).alias(f"actual_{v}") for v, c in NET_VOLUMES.items()],
            *[F.greatest(F.sum(F.when(ahead > 0, F.col(c))), F.lit(0.0)).alias(f"weight_{v}") for v, c in NET_VOLUMES.items()],
        )
        .where(reduce(or_, [F.col(f"weight_{v}") > 0 for v in NET_VOLUMES], F.col("reported")))
    )
    weights = weighed.groupBy("BUDGET_NODE", month).agg(*[F.sum(f"weight_{v}").alias(f"total_{v}") for v in NET_VOLUMES])
    plans = node_plan_variance(wells, fcube).select("BUDGET_NODE", month, "ScenarioName", *[f"plan_{v}" for v in NET_VOLUMES])
    node_month = [("BUDGET_NODE", "BUDGET_NODE"), (month, month)]
    joined = keyed_join(weighed, keyed_join(plans, weights, node_month), node_month, "inner")
    actual = {v: F.when(F.col("reported"), F.col(f"actual_{v}")).otherwise(0.0) for v in NET_VOLUMES}
    share = {v: F.col(f"plan_{v}") * F.try_divide(f"weight_{v}", f"total_{v}") for v in NET_VOLUMES}
    return joined.select(
        "PROPNUM", month, "ScenarioName", "BUDGET_NODE", *[c.alias(f"actual_{v}") for v, c in actual.items()],
        *[c.alias(f"plan_{v}") for v, c in share.items()],
        *[(actual[v] - share[v]).alias(v.replace("_", "_diff_")) for v in NET_VOLUMES],
    )
