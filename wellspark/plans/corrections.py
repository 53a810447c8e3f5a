"""Corrected inputs and restated results: clean daily volumes, changes between snapshots."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.operators.joins import keyed_join
from wellspark.plans.planning import NET_VOLUMES
from wellspark.plans.reports import volume_sum
from wellspark.sources.storage import checkpointed

_OUTER_SPACE = r"^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$"


def _folded(key: str) -> Column:
    return F.lower(F.regexp_replace(key, _OUTER_SPACE, ""))


def known_keys(daily: DataFrame, prop: DataFrame) -> DataFrame:
    """``(key, well, reason)`` for every well key of the daily table.

    ``well`` is the master's key: the same text, else the only one that is equal
    without outer white space and letter case. Otherwise ``reason`` says why
    there is none: ``missing_key``, ``unknown_well`` or ``ambiguous_well``.
    """
    wells = prop.select("PROPNUM").where("PROPNUM IS NOT NULL").distinct()
    similar = wells.groupBy(_folded("PROPNUM").alias("folded")).agg(F.count("*").alias("wells"), F.min("PROPNUM").alias("only"))
    keys = daily.select(F.col("Aries_Prop_Num").alias("key")).distinct().withColumn("folded", _folded("key"))
    matched = keys.join(wells, F.col("key") == F.col("PROPNUM"), "left").join(similar, "folded", "left")
    well = F.coalesce("PROPNUM", F.when(F.col("wells") == 1, F.col("only")))
    reason = F.when(F.col("key").isNull(), "missing_key").when(F.col("wells") > 1, "ambiguous_well").otherwise("unknown_well")
    return matched.select("key", well.alias("well"), F.when(well.isNull(), reason).alias("reason"))


def clean_daily_volumes(daily: DataFrame, prop: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily rows under their well's own key, without copies, and the rows of no known well.

    Both have the columns of ``daily``; the second keeps its rows as they are, repeats
    included, and adds the ``reason``. Restated rows differ in a volume or in their
    update time, so all of them stay. Cleaning the result again changes nothing.
    """
    columns = daily.columns
    rows = keyed_join(daily, checkpointed(known_keys(daily, prop)), [("Aries_Prop_Num", "key")])
    clean = rows.where("reason IS NULL").withColumn("Aries_Prop_Num", F.col("well")).select(*columns).distinct()
    return clean, rows.where("reason IS NOT NULL").select(*columns, "reason")


def volume_changes(old: DataFrame, new: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Well-months whose net gas, oil or NGL differ between two sets of net-volume rows.

    A value that only one side knows counts as a difference. Both sides are
    compared in one aggregation, so no join is needed and missing keys match.
    """
    keys = ("PROPNUM", "MON_END_DATE")
    sides = {"old": old, "new": new}
    months = [
        df.groupBy(*keys).agg(*[volume_sum(df, c).alias(c) for c in NET_VOLUMES.values()]).withColumn("side", F.lit(side))
        for side, df in sides.items()
    ]
    sums = reduce(DataFrame.unionByName, months).groupBy(*keys).agg(
        *[F.max(F.col("side") == side).alias(f"in_{side}") for side in sides],
        *[F.sum(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{v}") for v, c in NET_VOLUMES.items() for side in sides],
    )

    def differs(before: Column, after: Column) -> Column:
        return (before.isNull() != after.isNull()) | F.coalesce(F.abs(after - before) > tolerance, F.lit(False))

    changed = reduce(or_, [differs(F.col(f"old_{v}"), F.col(f"new_{v}")) for v in NET_VOLUMES])
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    return sums.where(~F.col("in_old") | ~F.col("in_new") | changed).select(
        *keys, change.alias("change"), *[f"{side}_{v}" for v in NET_VOLUMES for side in sides]
    )
