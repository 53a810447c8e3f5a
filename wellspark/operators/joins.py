"""Joins of production to wells, ownership, samples, recovery factors and plans.

Keys appear once, under the production side's name. With ``match_nulls``
(the default) missing keys match each other, by null-safe equality, which
Spark still plans as a hash or sort-merge join.

Production is always the left side, so adaptive execution can split a hot
well's partition of a sort-merge join. Only small tables (one row of recovery
factors, the plan cube, condensate samples) are broadcast, and only after their
size (rows times columns) has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.components import CONDENSATE_COLUMNS, RF_COLUMNS
from wellspark.functions.dates import month_end
from wellspark.operators.aggregates import mean_recovery, monthly_gas_quality
from wellspark.operators.columns import filter_scenarios

#: Well attributes the net-volume jobs carry, in output order.
WELL_COLUMNS = (
    "API", "PROPNUM", "WELLCOMPID", "LEASE", "BUDGET_NODE", "TYPE_CURVE_REGION",
    "TYPE_CURVE_SUBREGION", "LATITUDE", "LATITUDE_BH", "LONGITUDE", "LONGITUDE_BH",
    "FIRST_PROD", "EFF_LAT", "RSV_CAT",
)

#: Production and sample columns that join condensate samples.
CONDENSATE_KEYS = (("WELLCOMPID", "WellCompletionEKey"), ("MON_END_DATE", "SAMPLE_END_DATE"))

#: Largest table broadcast to every task, in values (rows times columns):
#: about 100 MB in memory for numeric columns.
BROADCAST_VALUE_LIMIT = 10_000_000

#: Copies of the plan made when it is too large to broadcast.
PLAN_SALT_BUCKETS = 64


def keys_equal(left: Column, right: Column, match_nulls: bool = True) -> Column:
    return left.eqNullSafe(right) if match_nulls else left == right


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
    match_nulls: bool = True,
) -> DataFrame:
    """Join on ``(left key, right key)`` pairs, keeping only the left key columns."""
    renamed = {r: f"__right_{r}" for _, r in pairs}
    right = right.withColumnsRenamed(renamed)
    cond = None
    for l_name, r_name in pairs:
        c = keys_equal(left[l_name], right[renamed[r_name]], match_nulls)
        cond = c if cond is None else cond & c
    return left.join(right, cond, how).drop(*renamed.values())


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_VALUE_LIMIT) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` holds at most ``limit`` values (rows times columns), else None."""
    return F.broadcast(df) if df.count() * max(len(df.columns), 1) <= limit else None


def expanding_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    match_nulls: bool = True,
) -> DataFrame:
    """Left join to a small, already size-checked table with many rows per key.

    The right rows of each key are gathered into one array, the arrays are
    broadcast and joined one to one, and the array is exploded (an empty
    match keeps the left row once, with nulls). The result is the same as a
    many-to-many left join, but every left-side expression is evaluated once
    per left row: in a fused many-to-many hash join the generated code
    evaluates them again for each match. Output: the left columns, then the
    right columns that are not keys.
    """
    right_keys = [r for _, r in pairs]
    values = [c for c in right.columns if c not in right_keys]
    grouped = right.groupBy(*right_keys).agg(F.collect_list(F.struct(*values)).alias("__matches"))
    joined = keyed_join(left, F.broadcast(grouped), pairs, "left", match_nulls)
    return joined.select(*left.columns, F.explode_outer("__matches").alias("__match")).select(
        *left.columns, *[F.col("__match")[c].alias(c) for c in values]
    )


def join_wells(fact: DataFrame, prop: DataFrame, columns: Sequence[str] = WELL_COLUMNS,
               key: str = "Aries_Prop_Num", match_nulls: bool = True) -> DataFrame:
    """Add well attributes to production, keeping production of unknown wells.

    The well key is taken from the production side, so it is never lost; wells
    without production do not appear. Output: the well columns in ``columns``
    order, then the production columns.
    """
    attrs = prop.select(*columns)
    joined = keyed_join(fact, attrs, [(key, "PROPNUM")], "left", match_nulls)
    rest = [c for c in fact.columns if c != key]
    return joined.select(
        *[F.col(key).alias("PROPNUM") if c == "PROPNUM" else F.col(c) for c in columns], *rest
    )


def join_well_attributes(df: DataFrame, prop: DataFrame, columns: Sequence[str], match_nulls: bool = True) -> DataFrame:
    """Add more attributes to rows that have their well's ``PROPNUM``; the rows stay where they are if the wells are few."""
    attrs = prop.select("PROPNUM", *columns)
    small = checked_broadcast(attrs)
    return keyed_join(df, attrs if small is None else small, [("PROPNUM", "PROPNUM")], "left", match_nulls)


def join_interest(df: DataFrame, interest: DataFrame, match_nulls: bool = True, count: str | None = None) -> DataFrame:
    """Add the revenue and working interest of each completion; no effective dates.

    With ``count``, ownership rows that are equal are joined once, and this column
    has their number (null without ownership).
    """
    shares = interest.select("WellCompletionEKey", "NetRevenueInterest", "GrossWorkingInterest")
    if count:
        shares = shares.groupBy(*shares.columns).agg(F.count(F.lit(1)).alias(count))
    return keyed_join(df, shares, [("WELLCOMPID", "WellCompletionEKey")], "left", match_nulls)


def numbered_interest(interest: DataFrame) -> DataFrame:
    """Different ownership rows of each completion, by revenue and working interest.

    ``owners`` is how many equal rows each stands for, ``owners_before`` how many rows
    of the completion come before it.
    """
    shares = interest.groupBy("WellCompletionEKey", "NetRevenueInterest", "GrossWorkingInterest").agg(F.count(F.lit(1)).alias("owners"))
    order = [F.col(c).asc_nulls_last() for c in ("NetRevenueInterest", "GrossWorkingInterest")]
    earlier = Window.partitionBy("WellCompletionEKey").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return shares.withColumn("owners_before", F.coalesce(F.sum("owners").over(earlier), F.lit(0)))


def join_numbered_interest(df: DataFrame, interest: DataFrame, match_nulls: bool = True) -> DataFrame:
    """``join_interest`` with the columns of ``numbered_interest``; the rows stay where they are if ownership rows are few."""
    shares, keys = numbered_interest(interest), [("WELLCOMPID", "WellCompletionEKey")]
    if checked_broadcast(shares) is not None:
        return expanding_join(df, shares, keys, match_nulls)
    return keyed_join(df, shares, keys, "left", match_nulls)


def join_gas_samples(df: DataFrame, gas: DataFrame, match_nulls: bool = True) -> DataFrame:
    """Add that month's mean gas analysis; a month without samples gets nulls."""
    quality = monthly_gas_quality(gas)
    return keyed_join(
        df, quality, [("WELLCOMPID", "WellCompletionEKey"), ("MON_END_DATE", "DATE")], "left", match_nulls
    )


def monthly_condensate(cond: DataFrame, mode: str = "each") -> DataFrame:
    """Condensate samples keyed by completion and month end.

    ``"each"`` keeps every sample; ``"monthly_mean"`` averages a month's
    samples into one, keeping its first sample stamp.
    """
    samples = cond.select(
        "WellCompletionEKey", "SampleDate", "Shrinkage_Factor_Stock_Tank_Liquid",
        "API_Gravity_Separator_Liquid", month_end("SampleDate").alias("SAMPLE_END_DATE"),
    )
    if mode == "each":
        return samples
    return samples.groupBy("WellCompletionEKey", "SAMPLE_END_DATE").agg(
        F.min("SampleDate").alias("SampleDate"),
        F.avg("Shrinkage_Factor_Stock_Tank_Liquid").alias("Shrinkage_Factor_Stock_Tank_Liquid"),
        F.avg("API_Gravity_Separator_Liquid").alias("API_Gravity_Separator_Liquid"),
    ).select(
        "WellCompletionEKey", "SampleDate", "Shrinkage_Factor_Stock_Tank_Liquid",
        "API_Gravity_Separator_Liquid", "SAMPLE_END_DATE",
    )


def join_condensate(df: DataFrame, cond: DataFrame, mode: str = "each", match_nulls: bool = True) -> DataFrame:
    """Add every condensate sample of the same completion and month.

    Several samples repeat the month's row, each with the full volumes.
    """
    return keyed_join(df, monthly_condensate(cond, mode), CONDENSATE_KEYS, "left", match_nulls)


def numbered_condensate(cond: DataFrame, mode: str = "each") -> DataFrame:
    """Condensate samples numbered from 0 within completion and month (``sample``).

    ``later_{c}`` and ``earlier_{c}`` hold the nearest known value of each quality
    column among the month's samples from this one on, and up to this one.
    """
    samples = monthly_condensate(cond, mode)
    month = Window.partitionBy("WellCompletionEKey", "SAMPLE_END_DATE")
    order = [F.col(c) for c in ("SampleDate", *CONDENSATE_COLUMNS)]
    up_to = month.orderBy(*[c.asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = month.orderBy(*[c.desc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return samples.withColumns({
        "sample": F.row_number().over(up_to) - 1,
        **{f"later_{c}": F.last(c, ignorenulls=True).over(onwards) for c in CONDENSATE_COLUMNS},
        **{f"earlier_{c}": F.last(c, ignorenulls=True).over(up_to) for c in CONDENSATE_COLUMNS},
    })


def count_condensate(df: DataFrame, cond: DataFrame, mode: str = "each", match_nulls: bool = True) -> DataFrame:
    """Add what ``join_condensate`` would repeat each row for, without repeating it.

    ``samples`` is the number of samples of the completion and month (null if none);
    ``first_{c}`` and ``last_{c}`` are their first and last known values.
    """
    months = numbered_condensate(cond, mode).groupBy("WellCompletionEKey", "SAMPLE_END_DATE").agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.min_by(f"later_{c}", "sample").alias(f"first_{c}") for c in CONDENSATE_COLUMNS],
        *[F.max_by(f"earlier_{c}", "sample").alias(f"last_{c}") for c in CONDENSATE_COLUMNS],
    )
    return keyed_join(df, months, CONDENSATE_KEYS, "left", match_nulls)


def join_numbered_condensate(df: DataFrame, cond: DataFrame, mode: str = "each", match_nulls: bool = True) -> DataFrame:
    """``join_condensate`` with the columns of ``numbered_condensate``.

    Rows are repeated where they are, after the one-to-one join, so a month with many
    samples of unknown completions is never shuffled or sorted in its repeated form.
    """
    samples = numbered_condensate(cond, mode)
    if checked_broadcast(samples) is not None:
        return expanding_join(df, samples, CONDENSATE_KEYS, match_nulls)
    return keyed_join(df, samples, CONDENSATE_KEYS, "left", match_nulls)


def join_recovery(df: DataFrame, plant_rf: DataFrame) -> DataFrame:
    """Put the mean recovery factor of each component on every row.

    The means form exactly one row, so they are attached as one scalar
    subquery, computed once before the main query runs, rather than by a
    join. Fails if the two inputs share a column name.
    """
    means = mean_recovery(plant_rf)
    shared = sorted(set(df.columns) & set(means.columns))
    if shared:
        raise ValueError(f"recovery factors share column names with the data: {shared}")
    row = means.select(F.struct(*means.columns).alias("means")).scalar()
    attached = df.withColumn("__recovery", row)
    return attached.withColumns({c: F.col("__recovery")[c] for c in means.columns}).drop("__recovery")


def plan_rows(fcube: DataFrame) -> DataFrame:
    """Budget and Forecast rows of the plan cube with the six plan columns."""
    return filter_scenarios(fcube)


def join_plan_by_month(df: DataFrame, fcube: DataFrame, date: str = "MON_END_DATE") -> DataFrame:
    """Add every node's plan rows of the month (many to many).

    The plan has a handful of rows per month, so a shuffle on the month would
    put a whole month of production in one task. The plan is broadcast when
    its checked size allows; otherwise each month's plan is copied into
    ``PLAN_SALT_BUCKETS`` buckets and production is spread over them by a hash
    of the row.
    """
    plan = plan_rows(fcube)
    if checked_broadcast(plan) is not None:
        return expanding_join(df, plan, [(date, "ProductionMonthEndDate")])
    buckets = F.lit(PLAN_SALT_BUCKETS)
    salted_plan = plan.withColumn("__bucket", F.explode(F.sequence(F.lit(0), buckets - 1)))
    salted = df.withColumn("__bucket", F.pmod(F.xxhash64(*df.columns), buckets).cast("int"))
    return keyed_join(
        salted, salted_plan, [(date, "ProductionMonthEndDate"), ("__bucket", "__bucket")], "left"
    ).drop("__bucket")


def join_plan_by_node(df: DataFrame, fcube: DataFrame, match_nulls: bool = True) -> DataFrame:
    """Add the plan rows of the well's own node and month: one per scenario."""
    plan = plan_rows(fcube)
    pairs = [("BUDGET_NODE", "BudgetNode"), ("MON_END_DATE", "ProductionMonthEndDate")]
    if checked_broadcast(plan) is not None:
        return expanding_join(df, plan, pairs, match_nulls)
    return keyed_join(df, plan, pairs, "left", match_nulls)


def pair_with_plants(df: DataFrame, plant_rf: DataFrame) -> DataFrame:
    """Pair every row with every recovery-factor row, repeats included.

    Rows are spread over ``PLAN_SALT_BUCKETS`` buckets and every bucket gets a
    copy of the plant table, so any number of plants is joined on the bucket.
    Adds ``plant`` (the first column) and the factors.
    """
    buckets = F.lit(PLAN_SALT_BUCKETS)
    plants = plant_rf.withColumnRenamed(plant_rf.columns[0], "plant")
    copies = plants.withColumn("__bucket", F.explode(F.sequence(F.lit(0), buckets - 1)))
    spread = df.withColumn("__bucket", F.pmod(F.xxhash64(*df.columns), buckets).cast("int"))
    return spread.join(copies, "__bucket").drop("__bucket")


__all__ = [
    "RF_COLUMNS", "WELL_COLUMNS", "checked_broadcast", "count_condensate", "join_condensate", "join_gas_samples",
    "join_interest", "join_numbered_condensate", "join_numbered_interest", "join_plan_by_month", "join_plan_by_node",
    "join_recovery", "join_well_attributes", "join_wells", "expanding_join", "keyed_join", "monthly_condensate",
    "numbered_condensate", "numbered_interest", "pair_with_plants", "plan_rows",
]
