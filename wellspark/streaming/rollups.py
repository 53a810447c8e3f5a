"""Monthly roll-ups kept current from inputs read as a stream.

Daily volume rows and gas lab samples arrive in any order and batching, late
rows included. A streaming aggregation keeps the running sums per key in
Spark's checkpointed state store (no watermark, so no row is ever too late),
and every micro-batch replaces the totals of the keys it touched in the output
table, bucket by bucket.

The totals are absolute, not increments, so a batch that is replayed after a
failure only writes the same totals again: a restart resumes from the checkpoint
and neither loses nor double counts rows. A batch becomes visible when its
version is committed. Buckets that a run wrote and has since replaced twice are
deleted, so storage follows the number of keys, not of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wellspark.functions.components import QUALITY_COLUMNS
from wellspark.functions.dates import month_end
from wellspark.functions.measures import gpm_to_yield
from wellspark.operators.aggregates import gas_quality_aggregates
from wellspark.operators.columns import GROSS_VOLUME_NAMES
from wellspark.sources.keyed import bucket_folders, delete_folder, read_keyed, write_keyed
from wellspark.sources.storage import begin_version, commit, latest_commit
from wellspark.sources.tables import normalize_columns


def _replace_totals(output: str, keys: Sequence[str]):
    made: set[str] = set()
    live: list[set[str]] = [set(), set()]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, totals = batch.sparkSession, batch.persist()
        last = latest_commit(spark, output)
        version, tag = begin_version(spark, output)
        write_keyed(output, last and last[1], tag, totals, totals.select(*keys))
        commit(spark, output, version, tag)
        totals.unpersist()
        folders = set(bucket_folders(spark, output, tag).values())
        made.update(folder for folder in folders if f"/{tag}/" in folder)
        # The version before stays, for those who are reading it.
        live[:] = [live[1], folders]
        for folder in made - live[0] - live[1]:
            delete_folder(spark, folder)
            made.remove(folder)

    return write


def start_rollup(
    stream: DataFrame,
    keys: Sequence[Column],
    aggs: Sequence[Column],
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a keyed streaming aggregation that keeps its totals in the table ``output``."""
    agg = stream.groupBy(*keys).agg(*aggs)
    names = agg.columns[: len(keys)]
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_replace_totals(output, names))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The rows of a roll-up's output, which may be empty; keys are given with their types."""
    last = latest_commit(spark, output)
    return read_keyed(spark, output, last and last[1], ", ".join([*keys, *[f"{v} double" for v in values]]))


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files of the stored ``schema`` as a stream with cleaned column names."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return normalize_columns(reader.parquet(path))


# Monthly volumes ------------------------------------------------------------------------------

VOLUME_KEYS = ("Aries_Prop_Num string", "MON_END_DATE date")


def start_monthly_volumes_stream(
    spark: SparkSession, daily_path: str, schema: StructType, output: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep monthly well volumes current from daily rows arriving as files under ``daily_path``."""
    stream = read_stream(spark, daily_path, schema, files_per_batch)
    aggs = [F.sum(src).alias(dst) for src, dst in GROSS_VOLUME_NAMES.items()]
    keys = [F.col("Aries_Prop_Num"), month_end("Prod_Dt").alias("MON_END_DATE")]
    return start_rollup(stream, keys, aggs, output, checkpoint, available_now)


def monthly_volumes_table(spark: SparkSession, output: str) -> DataFrame:
    """Current monthly volumes; an all-missing sum reads as 0."""
    values = list(GROSS_VOLUME_NAMES.values())
    current = current_totals(spark, output, VOLUME_KEYS, values)
    return current.withColumns({v: F.coalesce(F.col(v), F.lit(0.0)) for v in values})


# Gas quality ----------------------------------------------------------------------------------

QUALITY_KEYS = ("WellCompletionEKey long", "DATE date")


def start_gas_quality_stream(
    spark: SparkSession, gas_path: str, schema: StructType, output: str, checkpoint: str,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the monthly mean gas analysis current from samples arriving under ``gas_path``."""
    stream = read_stream(spark, gas_path, schema, files_per_batch)
    keys = [F.col("WellCompletionEKey"), month_end("SampleDate").alias("DATE")]
    return start_rollup(stream, keys, gas_quality_aggregates(), output, checkpoint, available_now)


def gas_quality_table(spark: SparkSession, output: str) -> DataFrame:
    """Current monthly gas analysis, with the yield derived from the mean GPM."""
    means = [c for c in QUALITY_COLUMNS if c != "NGLYield_WH"]
    current = current_totals(spark, output, QUALITY_KEYS, means)
    return current.withColumn("NGLYield_WH", gpm_to_yield(F.col("GPM_WH")))
