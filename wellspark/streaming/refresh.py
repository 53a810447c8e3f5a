"""Incremental refresh of the well performance table.

Cumulatives and milestones of a well depend on all of its months, so a well
is recomputed whole whenever any of its inputs changed. Each completed run
records a fingerprint per well: the row count and an order-free sum of row
hashes of its monthly rows, plus a hash of its master row. The next run
compares fingerprints, recomputes only the changed wells, and rewrites the hash
buckets that hold them as a new version of the table, which becomes current when
its commit record is written. A run that stops before
that leaves the previous version current, so starting again ends with the
same table, no well missing or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.plans.performance import (
    MONTHLY_COLUMNS,
    PERFORMANCE_COLUMNS,
    PERFORMANCE_WELL_COLUMNS,
    well_performance,
)
from wellspark.sources.keyed import read_keyed, write_keyed
from wellspark.sources.storage import begin_version, commit, latest_commit, part_path

FINGERPRINTS = "fingerprints"

#: Types of the columns that are not double precision numbers.
_TYPES = {"Prod_Dt": "date", "prod": "long", "MONTHS": "long"} | dict.fromkeys(
    ("API", "PROPNUM", "LEASE", "TYPE_CURVE_REGION", "TYPE_CURVE_SUBREGION", "FIRST_PROD", "RSV_CAT", "ZONE", "REGION9", "VINTAGE"), "string"
)
PERFORMANCE_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'double')}" for c in PERFORMANCE_COLUMNS)


def _row_hash(columns) -> Column:
    """Hash of a row; the null flags tell apart rows whose values moved between columns."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def fingerprints(prop: DataFrame, mon_prod: DataFrame) -> DataFrame:
    """One row per well key: its monthly row count and hash sum, and its master row hash."""
    monthly = mon_prod.groupBy(F.col("Aries_Prop_Num").alias("PROPNUM")).agg(
        F.count(F.lit(1)).alias("months"), F.sum(_row_hash(MONTHLY_COLUMNS)).alias("months_hash")
    )
    master = prop.groupBy("PROPNUM").agg(F.sum(_row_hash(PERFORMANCE_WELL_COLUMNS)).alias("master_hash"))
    return monthly.join(master, "PROPNUM", "left")


def _changed_wells(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    if previous is None:
        return current.select("PROPNUM")
    old = previous.select("PROPNUM", *[F.col(c).alias(f"old_{c}") for c in ("months", "months_hash", "master_hash")])
    both = current.join(old, "PROPNUM", "full_outer")
    same = (
        F.col("months").eqNullSafe(F.col("old_months"))
        & F.col("months_hash").eqNullSafe(F.col("old_months_hash"))
        & F.col("master_hash").eqNullSafe(F.col("old_master_hash"))
    )
    return both.where(~same).select("PROPNUM")


def refresh_well_performance(spark: SparkSession, prop: DataFrame, mon_prod: DataFrame, table: str) -> DataFrame:
    """Bring the well performance table at ``table`` up to date; returns its rows."""
    last = latest_commit(spark, table)
    previous = None if last is None else spark.read.parquet(part_path(table, FINGERPRINTS, last[1]))
    current = fingerprints(prop, mon_prod)
    changed = _changed_wells(current, previous).cache()
    if last is None or not changed.isEmpty():
        version, tag = begin_version(spark, table)
        monthly = mon_prod.join(changed, mon_prod["Aries_Prop_Num"] == changed["PROPNUM"], "left_semi")
        masters = prop.join(changed, "PROPNUM", "left_semi")
        fresh = well_performance(masters, monthly).select(*PERFORMANCE_COLUMNS)
        write_keyed(table, last and last[1], tag, fresh, changed)
        current.write.parquet(part_path(table, FINGERPRINTS, tag))
        commit(spark, table, version, tag)
    changed.unpersist()
    return read_well_performance(spark, table)


def read_well_performance(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a refreshed well performance table."""
    last = latest_commit(spark, table)
    if last is None:
        raise FileNotFoundError(f"no well performance table at {table}")
    return read_keyed(spark, table, last[1], PERFORMANCE_SCHEMA)
