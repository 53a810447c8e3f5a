"""Daily and monthly net volumes per well, beside the Budget and Forecast plan.

Gross production is joined to the well master, ownership, that month's gas
analysis and every condensate sample of the month; quality gaps are filled;
the mean plant recovery factors are attached; and the net-volume measures are
derived. The monthly job does this on monthly sums. The daily job fills quality
once per well and month, then puts it beside the days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.components import CONDENSATE_COLUMNS, QUALITY_COLUMNS, RF_COLUMNS
from wellspark.functions.dates import month_end
from wellspark.functions.measures import MEASURE_COLUMNS, net_volume_measures
from wellspark.operators.aggregates import monthly_volumes
from wellspark.operators.columns import rename_volumes
from wellspark.operators.joins import (
    WELL_COLUMNS,
    count_condensate,
    join_condensate,
    join_gas_samples,
    join_interest,
    join_numbered_condensate,
    join_numbered_interest,
    join_plan_by_month,
    join_plan_by_node,
    join_recovery,
    join_well_attributes,
    join_wells,
    keyed_join,
    numbered_interest,
)
from wellspark.operators.sequence import ordered_scan
from wellspark.plans.options import Options
from wellspark.sources.storage import stored

#: The twelve quality columns filled between samples.
FILLED_COLUMNS = (*QUALITY_COLUMNS, *CONDENSATE_COLUMNS)

#: Gross volume columns.
GROSS_COLUMNS = ("GRGAS_Mcf_Prod", "GROIL_Bbl_Prod", "GRGAS_Mcf_Sales", "GROIL_Bbl_Sales")

#: Tie-break after the period: rows repeated by ownership and condensate rows.
JOIN_TIEBREAK = (
    "NetRevenueInterest", "GrossWorkingInterest", "SampleDate", *CONDENSATE_COLUMNS,
)

#: Plan columns beside each daily row.
DAILY_PLAN_COLUMNS = ("ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs", "NetSalesNGLBBLs", "BudgetNode")

#: Plan columns beside each monthly row.
MONTHLY_PLAN_COLUMNS = ("ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs", "NetSalesNGLBBLs")


#: Samples of the month that each row is repeated for, and what stands for them until then.
_SAMPLE_COLUMNS = ("SampleDate", *CONDENSATE_COLUMNS)
_NEXT = {f"next_{c}": f"first_{c}" for c in CONDENSATE_COLUMNS}
_PREVIOUS = {f"previous_{c}": f"last_{c}" for c in CONDENSATE_COLUMNS}

#: How rows that stand for several are numbered and filled.
_GROUP_SCAN = {"totals": {"last_row": "rows"}, "fill_up_then_down": QUALITY_COLUMNS, "next_known": _NEXT, "previous_known": _PREVIOUS}


def _enriched(fact: DataFrame, tables, options: Options) -> DataFrame:
    df = join_wells(fact, tables["prop"], WELL_COLUMNS, match_nulls=options.match_nulls)
    df = join_interest(df, tables["interest"], options.match_nulls)
    df = join_gas_samples(df, tables["gas"], options.match_nulls)
    return join_condensate(df, tables["cond"], options.condensate, options.match_nulls)


def _grouped(fact: DataFrame, tables, options: Options) -> DataFrame:
    """The rows of ``_enriched`` before equal ones and condensate samples repeat them.

    ``rows`` is how many rows each stands for: ``copies`` equal ones for every sample.
    """
    keys = [F.col(c).alias(f"same_{c}") if c in GROSS_COLUMNS else F.col(c) for c in fact.columns]
    # Grouping would turn a volume of -0.0 into 0.0; its first value stays as it is.
    facts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("facts"), *[F.first(c).alias(c) for c in GROSS_COLUMNS])
    df = join_wells(facts.select(*fact.columns, "facts"), tables["prop"], WELL_COLUMNS, match_nulls=options.match_nulls)
    df = join_interest(df, tables["interest"], options.match_nulls, count="owners")
    df = join_gas_samples(df, tables["gas"], options.match_nulls)
    df = count_condensate(df, tables["cond"], options.condensate, options.match_nulls)
    df = df.withColumn("copies", F.col("facts") * F.coalesce("owners", F.lit(1)))
    return df.withColumn("rows", F.col("copies") * F.coalesce("samples", F.lit(1))).drop("facts", "owners", "samples")


def _scanned(df: DataFrame, order, options: Options, fill: bool, sizes: DataFrame, **scan) -> DataFrame:
    """Number each well's rows and fill quality gaps in ``order``; ``scan`` has what a fill needs, and how to number."""
    number = {k: scan.pop(k) for k in ("index", "totals") if k in scan}
    if not fill:
        return ordered_scan(df, "PROPNUM", order, sizes=sizes, **number)
    if options.fill_scope == "well":
        return ordered_scan(df, "PROPNUM", order, sizes=sizes, **number, **scan)
    numbered = stored(ordered_scan(df, "PROPNUM", order, sizes=sizes, **number))
    place = number["index"] if "index" in number else next(iter(number["totals"]))
    return ordered_scan(numbered, None, [F.col("PROPNUM"), F.col(place)], **scan)


def _repeated(df: DataFrame, tables, options: Options, fill: bool) -> DataFrame:
    """Every row of ``_grouped`` as often as it counts, with its sample and its number in the well (``DAYS``)."""
    df = df.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    df = join_numbered_condensate(df, tables["cond"], options.condensate, options.match_nulls)
    before = F.col("last_row").cast("long") - F.col("rows")
    df = df.withColumn("DAYS", before + F.coalesce("sample", F.lit(0)) * F.col("copies") + F.col("copy"))
    if fill:
        df = df.withColumns({c: F.coalesce(f"later_{c}", f"next_{c}", f"earlier_{c}", f"previous_{c}") for c in CONDENSATE_COLUMNS})
    return df


def _sequenced(fact: DataFrame, tables, order, options: Options, fill: bool, sizes: DataFrame, derive=lambda df: df,
               repeat: bool = True, groups: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Production rows with all joined columns, numbered per well as ``DAYS``, quality filled.

    Condensate samples without a completion match every well without one, so these rows
    grow with the product of both. They are put in order before the samples repeat them,
    and ``derive`` is applied there. Without ``repeat`` they stay so, and ``rows`` counts them.
    ``groups`` may give these rows, in order and filled, in a cheaper way.
    """
    if not tables["prop"].groupBy("PROPNUM").count().where("count > 1").isEmpty():
        # Rows of different completions can alternate within a well's month, sample by sample.
        scan = {"index": "DAYS", "fill_up_then_down": FILLED_COLUMNS}
        df = _scanned(_enriched(fact, tables, options), (*order, *JOIN_TIEBREAK), options, fill, sizes, **scan)
        return derive(df).withColumn("rows", F.lit(1))
    if groups is None:
        df = _scanned(_grouped(fact, tables, options), (*order, *JOIN_TIEBREAK[:2]), options, fill, sizes, **_GROUP_SCAN)
    else:
        df = groups()
    df = derive(df)
    return _repeated(df, tables, options, fill) if repeat else df


def _measures(tables, options: Options):
    def derive(df: DataFrame) -> DataFrame:
        df = join_recovery(df, tables["plant_rf"]).withColumn("prod", F.lit(1).cast("long"))
        return net_volume_measures(df, options.ethane_shrink, options.net_shrink)

    return derive


#: Columns of the monthly rows before the recovery factors.
MONTHLY_BASE_COLUMNS = (
    *WELL_COLUMNS, "MON_END_DATE", *GROSS_COLUMNS, "NetRevenueInterest", "GrossWorkingInterest",
    *QUALITY_COLUMNS, "SampleDate", *CONDENSATE_COLUMNS,
)

def _monthly(tables, options: Options, fill: bool = True, derive=lambda df: df, repeat: bool = True) -> DataFrame:
    daily = tables["daily"]
    partitions = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(df: DataFrame) -> DataFrame:
        # Few monthly rows become very many: without this a handful of tasks would write them all.
        return derive(df.repartition(partitions) if repeat else df)

    months = daily.select(F.col("Aries_Prop_Num").alias("PROPNUM"), month_end("Prod_Dt").alias("month")).distinct()
    return _sequenced(monthly_volumes(daily), tables, ("MON_END_DATE",), options, fill, months, spread, repeat)


def monthly_sequenced(tables, options: Options = Options(), fill: bool = True) -> DataFrame:
    """Monthly rows numbered per well (``DAYS``), quality filled unless ``fill`` is False."""
    return _monthly(tables, options, fill).select(*MONTHLY_BASE_COLUMNS, "DAYS")


def monthly_net_rows(tables, options: Options = Options()) -> DataFrame:
    """Net volumes per well-month before the plan join (73 columns)."""
    rows = _monthly(tables, options, derive=_measures(tables, options))
    return rows.select(*MONTHLY_BASE_COLUMNS, *RF_COLUMNS, "prod", "DAYS", *MEASURE_COLUMNS)


def monthly_net_groups(tables, options: Options = Options()) -> DataFrame:
    """``monthly_net_rows`` for sums: rows that differ in condensate sample and number only are one.

    ``rows`` says how many each stands for. Has no condensate columns and no ``DAYS``.
    """
    groups = _monthly(tables, options, derive=_measures(tables, options), repeat=False)
    base = [c for c in MONTHLY_BASE_COLUMNS if c not in _SAMPLE_COLUMNS]
    return groups.select(*base, *RF_COLUMNS, "prod", *MEASURE_COLUMNS, "rows")


def monthly_net_volumes(tables, options: Options = Options()) -> DataFrame:
    """Net volumes per well-month beside the plan of the well's node (77 columns)."""
    rows = monthly_net_rows(tables, options)
    planned = join_plan_by_node(rows, tables["fcube"], options.match_nulls)
    return planned.select(*rows.columns, *MONTHLY_PLAN_COLUMNS)


#: Columns of the daily rows before the recovery factors.
DAILY_BASE_COLUMNS = (
    *WELL_COLUMNS, "Prod_Dt", "MON_END_DATE", *GROSS_COLUMNS, "NetRevenueInterest", "GrossWorkingInterest",
    *QUALITY_COLUMNS, "SampleDate", *CONDENSATE_COLUMNS,
)

#: Order of a well's daily rows: the day, then every value that can differ.
DAILY_ORDER = ("Prod_Dt", *GROSS_COLUMNS)


def _well_month(well: str) -> dict[str, Column]:
    """Well and month as columns without nulls, so that they join by '='; no month ends on the stand-in."""
    return {
        "well": F.coalesce(well, F.lit("")),
        "no_well": F.col(well).isNull(),
        "month": F.coalesce("MON_END_DATE", F.lit("1970-01-01").cast("date")),
    }


def _filled_months(fact: DataFrame, tables, options: Options) -> DataFrame:
    """Each well's months with their number of daily rows (``days``), quality filled, and ``rows`` as in ``_grouped``."""
    days = fact.groupBy("Aries_Prop_Num", "MON_END_DATE").agg(F.count(F.lit(1)).alias("days"))
    df = join_wells(days, tables["prop"], ("PROPNUM", "WELLCOMPID"), match_nulls=options.match_nulls)
    owners = numbered_interest(tables["interest"]).groupBy("WellCompletionEKey").agg(F.sum("owners").alias("owned"))
    df = keyed_join(df, owners, [("WELLCOMPID", "WellCompletionEKey")], "left", options.match_nulls)
    df = join_gas_samples(df, tables["gas"], options.match_nulls)
    df = count_condensate(df, tables["cond"], options.condensate, options.match_nulls)
    df = df.withColumns({c: F.coalesce(c, F.lit(1)) for c in ("owned", "samples")})
    df = df.withColumn("rows", F.col("days") * F.col("owned") * F.col("samples"))
    return _scanned(df, ("MON_END_DATE",), options, True, df.select("PROPNUM"), **_GROUP_SCAN)


def _daily_groups(fact: DataFrame, tables, options: Options) -> DataFrame:
    """The rows of ``_grouped`` for daily rows, numbered and filled.

    Samples, and so the fills, are the same on all days of a well's month. They are worked
    out per month; the daily rows are shuffled once, by well and month, with their volumes alone.
    """
    keys = ("well", "no_well", "month")
    months = _filled_months(fact, tables, options)
    months = months.withColumns(_well_month("PROPNUM")).withColumn("before_month", F.col("last_row").cast("long") - F.col("rows"))
    volumes = fact.select(*[c.alias(name) for name, c in _well_month("Aries_Prop_Num").items()], "Prod_Dt", *GROSS_COLUMNS)
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in DAILY_ORDER])
    df = volumes.withColumns({
        "place": F.row_number().over(order),
        "first_place": F.rank().over(order),
        "facts": F.count(F.lit(1)).over(order.rangeBetween(Window.currentRow, Window.currentRow)),
    }).where("place = first_place")
    df = df.join(months.drop("rows", "last_row"), list(keys)).drop(*keys)
    df = join_well_attributes(df, tables["prop"], [c for c in WELL_COLUMNS if c not in ("PROPNUM", "WELLCOMPID")], options.match_nulls)
    df = join_numbered_interest(df, tables["interest"], options.match_nulls)
    owners, before = F.coalesce("owners", F.lit(1)), F.coalesce("owners_before", F.lit(0))
    df = df.withColumn("copies", F.col("facts") * owners).withColumn("rows", F.col("copies") * F.col("samples"))
    # Rows of the month up to this one, before samples repeat them.
    up_to = (F.col("place") - 1) * F.col("owned") + F.col("facts") * before + F.col("copies")
    last = up_to == F.col("days") * F.col("owned")
    return df.withColumns({
        "last_row": F.col("before_month") + up_to * F.col("samples"),
        **{later: F.when(last, F.col(later)).otherwise(F.coalesce(first, later)) for later, first in _NEXT.items()},
    })


def daily_net_rows(tables, options: Options = Options()) -> DataFrame:
    """Net volumes per well-day before the plan join (74 columns)."""
    fact = rename_volumes(tables["daily"]).select(
        "Aries_Prop_Num", "Prod_Dt", month_end("Prod_Dt").alias("MON_END_DATE"), *GROSS_COLUMNS
    )
    sizes = tables["daily"].select(F.col("Aries_Prop_Num").alias("PROPNUM"))
    rows = _sequenced(fact, tables, DAILY_ORDER, options, True, sizes, derive=_measures(tables, options),
                      groups=lambda: _daily_groups(fact, tables, options))
    return rows.select(*DAILY_BASE_COLUMNS, *RF_COLUMNS, "prod", "DAYS", *MEASURE_COLUMNS)


def daily_net_volumes(tables, options: Options = Options()) -> DataFrame:
    """Net volumes per well-day beside the plan (79 columns).

    By default every node's plan rows of the month are set beside
    each row (``daily_plan_keys="month"``), so plan volumes repeat and must
    not be summed; ``"node_month"`` keeps only the well's own node.
    """
    rows = daily_net_rows(tables, options)
    if options.daily_plan_keys == "month":
        planned = join_plan_by_month(rows, tables["fcube"])
    else:
        planned = join_plan_by_node(rows, tables["fcube"], options.match_nulls).withColumn(
            "BudgetNode", F.when(F.col("ScenarioName").isNotNull(), F.col("BUDGET_NODE"))
        )
    return planned.select(*rows.columns, *DAILY_PLAN_COLUMNS)
