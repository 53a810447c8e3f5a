"""From raw documents to packed training sequences.

Quality rules, removal of near copies, removal of documents that hold benchmark
questions, redaction of secrets, and packing. Each stage works on all documents
that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.llm.decontamination import find_questions
from wellspark.llm.packing import pack_texts
from wellspark.llm.quality import quality_verdicts
from wellspark.llm.queries import END_ID, table, tokenizer_ranks
from wellspark.llm.secret_scan import redact
from wellspark.llm.simhash import near_duplicates
from wellspark.sources.storage import new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among the dropped ones; those without a doc_id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _without(docs, quality_verdicts(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id."""
    return _without(docs, near_duplicates(docs).where("component_id <> doc_id"))


def drop_leaked_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark question was found."""
    return _without(docs, find_questions(docs, table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in sequences of 2048."""
    return pack_texts(docs, tokenizer_ranks(), END_ID)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("benchmark questions", drop_leaked_questions),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's ``documents`` table.

    The result of each stage is written under the session's checkpoint folder
    and read again, so a failure repeats one stage at most.
    """
    written = new_run_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
