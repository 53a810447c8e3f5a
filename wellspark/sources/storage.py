"""Shared storage for job outputs: the work folder and versioned tables.

Outputs that change between runs (snapshots, refreshed tables) are written as
new versions beside the old ones and become visible only when a small commit
record is written after the data. A run that stops half way leaves an
uncommitted version that readers ignore; nothing is ever deleted or
overwritten in place, so a retry cannot lose committed data.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``),
    which on a cluster must name storage every executor can reach. Only a
    local-mode session without one gets a fresh temporary folder; any other
    session without one is refused, since executors would write to their own
    disks.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; job state and ordered scans are written there")
    local = tempfile.mkdtemp(prefix="wellspark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def _commits_path(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


_COMMIT_SCHEMA = "version long, tag string, committed_at timestamp"


def latest_commit(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """``(version, tag)`` of the newest committed version of a table, or None."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(_commits_path(path))
    except AnalysisException:
        return None
    row = commits.orderBy(F.col("version").desc()).select("version", "tag").first()
    return None if row is None else (row["version"], row["tag"])


def begin_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and unique folder tag of the next version of a table."""
    last = latest_commit(spark, path)
    version = 1 if last is None else last[0] + 1
    return version, f"v{version:06d}-{uuid.uuid4().hex[:12]}"


def part_path(path: str, part: str, tag: str) -> str:
    """Folder of one part (a table) of one version."""
    return f"{path.rstrip('/')}/{part}/{tag}"


def commit(spark: SparkSession, path: str, version: int, tag: str) -> None:
    """Record a version as complete; called after all of its data is written."""
    record = spark.createDataFrame(
        [(version, tag, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(_commits_path(path))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written under the work folder.

    Later steps read the written copy, so a lost executor never repeats the
    work behind it. Spark deletes the copy once the returned DataFrame is no
    longer referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is set; otherwise it stays under the work folder until that is cleared.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as a Parquet table under the work folder.

    Takes less room than ``checkpointed`` and lets later steps read single
    columns. The table stays until the work folder is cleared.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
