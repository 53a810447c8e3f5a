"""Well performance: months on production, normalised volumes, running totals.

One job answers "how much had each well produced by months 3, 6 and 12?":
monthly production is joined to the well master, numbered per well, divided
by lateral length, accumulated and sampled at the milestone months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import vintage_year
from wellspark.functions.measures import lateral_normalized
from wellspark.operators.joins import join_wells
from wellspark.operators.sequence import ordered_scan

#: Well attributes of the performance table, in output order.
PERFORMANCE_WELL_COLUMNS = (
    "API", "PROPNUM", "LEASE", "TYPE_CURVE_REGION", "TYPE_CURVE_SUBREGION", "LATITUDE",
    "LATITUDE_BH", "LONGITUDE", "LONGITUDE_BH", "FIRST_PROD", "EFF_LAT", "RSV_CAT", "ZONE", "REGION9",
)

#: Monthly production columns used.
MONTHLY_COLUMNS = ("Aries_Prop_Num", "Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl")

#: Order of a well's months: date, then gas, then oil, ascending, nulls last.
MONTH_ORDER = ("Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl")

#: Months on production at which cumulatives are reported.
MILESTONES = (3, 6, 12)

#: Output columns, in order.
PERFORMANCE_COLUMNS = (
    *PERFORMANCE_WELL_COLUMNS, "Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl", "VINTAGE", "prod",
    "MONTHS", "GAS_MCF_1000", "OIL_BBL_1000", "CUMGAS_MCF", "CUMOIL_BBL",
    *(f"CUMGAS_{n}MMCF" for n in MILESTONES), *(f"CUMOIL_{n}MBO" for n in MILESTONES),
)

_TOTALS = {"CUMGAS_MCF": "Vol_Gas_Prod_Mcf", "CUMOIL_BBL": "Vol_Oil_Prod_Bbl"}


def _milestone_spec():
    spec = {f"CUMGAS_{n}MMCF": ("CUMGAS_MCF", n) for n in MILESTONES}
    spec.update({f"CUMOIL_{n}MBO": ("CUMOIL_BBL", n) for n in MILESTONES})
    return spec


def period_index(mon_prod: DataFrame, key: str = "Aries_Prop_Num") -> DataFrame:
    """Number each well's monthly rows from 1 as ``MONTHS``; rows count, calendar gaps do not."""
    return ordered_scan(mon_prod.select(*MONTHLY_COLUMNS), key, MONTH_ORDER, index="MONTHS")


def cumulative_volumes(mon_prod: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Running gas and oil totals per well in months-on-production order."""
    scanned = ordered_scan(
        mon_prod.select(*MONTHLY_COLUMNS), "Aries_Prop_Num", MONTH_ORDER,
        index="MONTHS", totals=_TOTALS, skip_nulls=skip_nulls,
    )
    return scanned.select("Aries_Prop_Num", "MONTHS", "CUMGAS_MCF", "CUMOIL_BBL")


def _first_months(rows: DataFrame, key: str, skip_nulls: bool, *more: Column) -> DataFrame:
    """Cumulative gas (MMcf) and oil (MBO) at each milestone per ``key``, with further aggregates.

    Only the rows up to the last milestone are needed. Every task picks those of
    its own rows before the exchange, so a well sends at most that many per task.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in MONTH_ORDER]))
    early = rows.withColumn("MONTHS", place).where(F.col("MONTHS") <= max(MILESTONES))

    def at(volume: str, n: int) -> Column:
        known = F.count(F.when(F.col("MONTHS") <= n, F.col(volume)))
        enough = (F.max("MONTHS") >= n) & ((known > 0) if skip_nulls else (known == n))
        return F.when(enough, F.sum(F.when(F.col("MONTHS") <= n, F.col(volume))) / 1000.0)

    return early.groupBy(key).agg(*[at(_TOTALS[total], n).alias(out) for out, (total, n) in _milestone_spec().items()], *more)


def milestone_volumes(mon_prod: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Each well's cumulative gas (MMcf) and oil (MBO) at months 3, 6 and 12."""
    return _first_months(mon_prod.select(*MONTHLY_COLUMNS), "Aries_Prop_Num", skip_nulls)


def well_performance(prop: DataFrame, mon_prod: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """The per-well monthly performance table (30 columns).

    Production of wells missing from the master is kept with null attributes;
    dates are used as given. With ``skip_nulls`` running totals skip missing
    volumes instead of turning null from the first gap on.
    """
    joined = join_wells(mon_prod.select(*MONTHLY_COLUMNS), prop, PERFORMANCE_WELL_COLUMNS)
    joined = joined.withColumns(
        {
            "VINTAGE": vintage_year("FIRST_PROD", prop.schema["FIRST_PROD"].dataType),
            "prod": F.lit(1).cast("long"),
        }
    )
    spec = _milestone_spec()
    scanned = ordered_scan(
        joined, "PROPNUM", MONTH_ORDER, index="MONTHS", totals=_TOTALS, skip_nulls=skip_nulls, at_index=spec,
    )
    scanned = lateral_normalized(scanned).withColumns({c: F.col(c) / F.lit(1000.0) for c in spec})
    return scanned.select(*PERFORMANCE_COLUMNS)


def type_curve_by_vintage(performance: DataFrame) -> DataFrame:
    """Mean normalised monthly gas and oil by peer region, vintage and month on production."""
    return performance.groupBy("TYPE_CURVE_REGION", "VINTAGE", "MONTHS").agg(
        F.count_distinct("PROPNUM").alias("wells"),
        F.avg("GAS_MCF_1000").alias("mean_gas_mcf_1000"),
        F.avg("OIL_BBL_1000").alias("mean_oil_bbl_1000"),
    )


def well_milestones(prop: DataFrame, mon_prod: DataFrame) -> DataFrame:
    """One row per producing well with its region, vintage and cumulative volumes at the milestones."""
    rows = join_wells(mon_prod.select(*MONTHLY_COLUMNS), prop, ("PROPNUM", "TYPE_CURVE_REGION", "FIRST_PROD"))
    vintage = vintage_year("FIRST_PROD", prop.schema["FIRST_PROD"].dataType)
    return _first_months(
        rows, "PROPNUM", False,
        F.first("TYPE_CURVE_REGION", ignorenulls=True).alias("TYPE_CURVE_REGION"), F.first(vintage, ignorenulls=True).alias("VINTAGE"),
    )


def top_k_per_group(df: DataFrame, group: str, order, k: int, spread_key: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank``.

    Each group is first cut into hash buckets of ``spread_key`` and only every
    bucket's own top ``k`` survives, so the final ranking per group reads at
    most ``k * buckets`` rows however large the group is.
    """
    bucket = F.pmod(F.xxhash64(spread_key), F.lit(buckets))
    local = Window.partitionBy(group, "__bucket").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    pre = (
        df.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(local))
        .where(F.col("__r") <= k)
    )
    return pre.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= k).drop(
        "__bucket", "__r"
    )


def top_wells_by_region(milestones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` wells with the largest 12-month cumulative gas in each peer region."""
    wells = milestones.where(
        F.col("TYPE_CURVE_REGION").isNotNull() & F.col("CUMGAS_12MMCF").isNotNull()
    )
    ranked = top_k_per_group(
        wells, "TYPE_CURVE_REGION", [F.col("CUMGAS_12MMCF").desc(), F.col("PROPNUM").asc()], k, "PROPNUM"
    )
    return ranked.select("TYPE_CURVE_REGION", "rank", "PROPNUM", "CUMGAS_12MMCF", "CUMOIL_12MBO")


def type_curve_percentiles(milestones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """P10, P50 and P90 of 12-month cumulative gas per peer region and vintage.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    wells before anything is shuffled; the answers are values of the group.
    """
    wells = milestones.where(F.col("CUMGAS_12MMCF").isNotNull())
    return wells.groupBy("TYPE_CURVE_REGION", "VINTAGE").agg(
        F.count(F.lit(1)).alias("wells"),
        F.percentile_approx("CUMGAS_12MMCF", [0.1, 0.5, 0.9], accuracy).alias("__p"),
    ).select(
        "TYPE_CURVE_REGION", "VINTAGE", "wells",
        F.col("__p")[0].alias("p10"), F.col("__p")[1].alias("p50"), F.col("__p")[2].alias("p90"),
    )


def decline_curve_fit(prop: DataFrame, mon_prod: DataFrame) -> DataFrame:
    """Exponential (Arps b = 0) decline fitted to each well's monthly gas.

    Calendar months from the well's peak on, with positive gas, are fitted by
    least squares of ln(gas) on months since the peak. A month with several rows
    counts once, with its largest volume. The fit is a handful of sums
    per well, so it is an ordinary partial aggregation. Output per well:
    months used, the peak's month end, initial rate ``qi_mcf`` (Mcf per month at the peak), nominal
    monthly decline ``decline_per_month``, effective annual decline and R².
    """
    month = F.year("Prod_Dt") * 12 + F.month("Prod_Dt")
    prod = (
        mon_prod.where((F.col("Vol_Gas_Prod_Mcf") > 0) & ~F.isnan("Vol_Gas_Prod_Mcf"))
        .groupBy(F.col("Aries_Prop_Num").alias("PROPNUM"), month.alias("MONTHS"))
        .agg(F.max("Vol_Gas_Prod_Mcf").alias("Vol_Gas_Prod_Mcf"))
    )
    regions = prop.groupBy("PROPNUM").agg(F.first("TYPE_CURVE_REGION", ignorenulls=True).alias("TYPE_CURVE_REGION"))
    peaks = prod.groupBy("PROPNUM").agg(
        F.max_by("MONTHS", F.struct(F.col("Vol_Gas_Prod_Mcf"), -F.col("MONTHS"))).alias("__peak")
    )
    pts = prod.join(peaks, "PROPNUM").where(F.col("MONTHS") >= F.col("__peak")).select(
        "PROPNUM", "__peak",
        (F.col("MONTHS") - F.col("__peak")).cast("double").alias("t"),
        F.log(F.col("Vol_Gas_Prod_Mcf")).alias("y"),
    )
    s = pts.groupBy("PROPNUM", "__peak").agg(
        F.count(F.lit(1)).alias("months_fitted"),
        F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).join(regions, "PROPNUM", "left")
    n = F.col("months_fitted").cast("double")
    sxx = F.col("stt") - F.col("st") * F.col("st") / n
    sxy = F.col("sty") - F.col("st") * F.col("sy") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.try_divide(sxy, F.when(sxx > 0, sxx))
    intercept = (F.col("sy") - slope * F.col("st")) / n
    peak_month = F.last_day(F.add_months(F.lit("0001-01-01").cast("date"), F.col("__peak") - 13))
    return s.select(
        "PROPNUM", "TYPE_CURVE_REGION", "months_fitted", peak_month.alias("peak_month"),
        F.exp(intercept).alias("qi_mcf"),
        (-slope).alias("decline_per_month"),
        (F.lit(1.0) - F.exp(slope * F.lit(12.0))).alias("annual_effective_decline"),
        F.try_divide(sxy * sxy, F.when((sxx > 0) & (syy > 0), sxx * syy)).alias("r_squared"),
    )
