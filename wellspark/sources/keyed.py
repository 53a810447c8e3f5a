"""Tables that are updated by key, one hash bucket at a time.

Rows lie in a fixed number of buckets by a hash of their key. A new version writes
only the buckets that hold a changed key, and a small list that says which version
each bucket is in. The caller commits the version when everything is written, so a
run that stops half way changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.sources.storage import part_path

DATA, PLACES = "data", "places"
BUCKET = "__bucket"

#: Buckets of a new table. A bucket is rewritten whole, so a large table wants more.
BUCKETS = 32


def bucket_folders(spark: SparkSession, path: str, tag: str | None) -> dict[int, str]:
    """The folder of every bucket of one version that has rows; there are none without a version."""
    if tag is None:
        return {}
    return {row.bucket: f"{part_path(path, DATA, row.tag)}/{BUCKET}={row.bucket}" for row in _places(spark, path, tag) if row.tag}


def _places(spark: SparkSession, path: str, tag: str) -> list:
    return spark.read.schema("bucket int, tag string").parquet(part_path(path, PLACES, tag)).collect()


def read_keyed(spark: SparkSession, path: str, tag: str | None, schema) -> DataFrame:
    """All rows of one version, with the columns of ``schema``."""
    folders = bucket_folders(spark, path, tag)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def write_keyed(path: str, previous: str | None, tag: str, fresh: DataFrame, changed: DataFrame, buckets: int = BUCKETS) -> None:
    """Write version ``tag``: the previous one with all rows of the ``changed`` keys replaced by ``fresh``.

    ``changed`` has the key columns only. Null keys equal each other. ``buckets``
    counts for the first version; later ones keep its number.
    """
    spark, keys = fresh.sparkSession, changed.columns
    places = {n: None for n in range(buckets)} if previous is None else {row.bucket: row.tag for row in _places(spark, path, previous)}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(places))).cast("int")
    touched = {row[0] for row in changed.select(bucket).distinct().collect()}
    folders = [folder for n, folder in bucket_folders(spark, path, previous).items() if n in touched]
    if folders:
        replaced = changed.distinct().toDF(*[f"__changed_{k}" for k in keys])
        kept = spark.read.schema(fresh.schema).parquet(*folders)
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__changed_{k}")) for k in keys])
        fresh = kept.join(replaced, same, "left_anti").unionByName(fresh)
    data = part_path(path, DATA, tag)
    # By range, so a bucket with a very large key is written by several tasks and others by one or two.
    dealt = fresh.withColumn(BUCKET, bucket).repartitionByRange(BUCKET, F.xxhash64(*fresh.columns))
    dealt.write.partitionBy(BUCKET).parquet(data)
    written = {row[0] for row in spark.read.schema(f"{BUCKET} int").parquet(data).distinct().collect()}
    places |= {n: tag if n in written else None for n in touched}
    spark.createDataFrame(list(places.items()), "bucket int, tag string").coalesce(1).write.parquet(part_path(path, PLACES, tag))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder, on any storage that Spark writes to. Only for folders that the caller made in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
