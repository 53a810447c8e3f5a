"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document becomes a vector of transformed text statistics. For every
language and source, a minimum-covariance-determinant estimate gives the mean
and covariance of the bulk of its documents: starting from medians and median
absolute deviations, each concentration step keeps the half of the documents
nearest to the current centre and estimates both anew, so junk may be a large
part of a source without passing for its bulk. Documents at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.text_columns import map_batches
from wellspark.llm.text_statistics import text_statistics
from wellspark.sources.storage import checkpointed

#: Share of a group's documents that the estimate rests on.
SUPPORT = 0.5
#: Makes the covariance of the nearest half of a normal sample in five dimensions that of the whole.
CONSISTENCY = 1.914
STEPS = 4
#: A chi-square variable with five degrees of freedom exceeds this once in a million.
MAX_DISTANCE = 35.9
#: Sources with fewer documents are judged together with the other small ones of their language.
MIN_GROUP = 50
#: Groups up to this number (about 300 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_GROUPS = 20_000
#: Beyond that, rows of a group are dealt over so many parts.
PARTS = 64


def _features() -> dict[str, tuple[Column, float]]:
    """Transformed statistics, each with the least spread assumed for it.

    Counts are damped as if each text went on for 50 more ordinary words, so a
    short text does not look unusual by chance alone.
    """
    words = F.col("n_words") + 50
    chars = F.col("word_chars") + 250
    return {
        "word_length": (F.log(chars / words), 0.02),
        "symbols": (F.sqrt(F.col("n_symbols") / chars), 0.03),
        "repeated_lines": (F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)), 0.2),
        "repeated_words": (F.sqrt(F.col("n_repeat_words") / words), 0.15),
        "echoes": (F.sqrt(F.col("n_echoes") / words), 0.06),
    }


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each row's group, however many rows one group has."""
    if groups.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), "group", "left")
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", *_features()), F.lit(PARTS)).cast("int"))
    return dealt.join(parts, ["group", "part"], "left").drop("part")


def _grouped(statistics: DataFrame) -> DataFrame:
    """Transformed statistics with the group whose documents each is compared with."""
    features = {name: column for name, (column, _) in _features().items()}
    keyed = statistics.withColumns(features | {"group": F.to_json(F.struct("lang", "source"))})
    sizes = checkpointed(keyed.groupBy("group").agg(F.count("*").alias("size")))
    pooled = F.to_json(F.struct("lang", F.lit(True).alias("small_sources")))
    return _with_groups(keyed, sizes).withColumn(
        "group", F.when(F.col("size") >= MIN_GROUP, F.col("group")).otherwise(pooled)
    ).drop("size")


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance to the attached centre."""
    terms = [
        (F.col(a) - F.col("centre")[i]) * (F.col(b) - F.col("centre")[j]) * F.col("precision")[i * len(names) + j]
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return sum(terms[1:], terms[0])


def _estimates(moments: DataFrame, floors: list[float], consistency: float) -> DataFrame:
    """``(group, size, centre, precision)`` from means and covariances per group."""

    def make(batch: pa.RecordBatch) -> dict:
        size = len(floors)
        covariances = np.array(batch["covariance"].to_pylist(), float).reshape(-1, size, size)
        precise = np.linalg.inv(covariances * consistency + np.diag(np.square(floors)))
        rows = pa.array(precise.reshape(-1, size * size).tolist(), pa.list_(pa.float64()))
        return {"group": batch["group"], "size": batch["size"], "centre": batch["centre"], "precision": rows}

    schema = "group string, size long, centre array<double>, precision array<double>"
    return checkpointed(map_batches(moments.select("group", "size", "centre", "covariance"), make, schema))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the bulk of each group's documents."""
    names, floors = list(_features()), [floor for _, floor in _features().values()]
    medians = checkpointed(rows.groupBy("group").agg(F.array(*[F.percentile_approx(n, 0.5) for n in names]).alias("centre")))
    deviations = _with_groups(rows, medians).groupBy("group").agg(
        F.count("*").alias("size"), F.first("centre").alias("centre"),
        *[F.percentile_approx(F.abs(F.col(n) - F.col("centre")[i]), 0.5).alias(n) for i, n in enumerate(names)],
    )
    # 1.4826 median absolute deviations are the standard deviation of a normal sample.
    spread = [F.pow(1.4826 * F.col(n), 2) for n in names]
    start = deviations.select(
        "group", "size", "centre",
        F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))]).alias("covariance"),
    )
    groups = _estimates(start, floors, 1.0)
    for _ in range(STEPS):
        measured = _with_groups(rows, groups.drop("size")).withColumn("distance", _distance(names)).drop("centre", "precision")
        limits = checkpointed(measured.groupBy("group").agg(F.percentile_approx("distance", SUPPORT).alias("limit"), F.count("*").alias("size")))
        near = _with_groups(measured, limits).where("distance <= limit")
        moments = near.groupBy("group").agg(
            F.first("size").alias("size"),
            F.array(*[F.avg(n) for n in names]).alias("centre"),
            F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("covariance"),
        )
        groups = _estimates(moments, floors, CONSISTENCY)
    return groups


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text, lang, source)``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated
    8-word windows. ``kept`` is false for these and for documents further than
    ``MAX_DISTANCE`` from the centre of their language and source. A null lang
    or source is a value of its own. Groups of fewer than ``MIN_GROUP`` documents
    are judged by the fixed limits only. A null text counts as one without words.
    """
    statistics = checkpointed(text_statistics(docs))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = _grouped(statistics.withColumn("base_failed", base_failed))
    groups = robust_estimates(rows)
    judged = _with_groups(rows, groups).withColumn("distance", _distance(list(_features())))
    far = (F.col("size") >= MIN_GROUP) & (F.col("distance") > MAX_DISTANCE)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "distance",
    )
