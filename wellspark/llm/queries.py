"""Corpus jobs over a folder of input tables.

Each job takes ``(spark, folder)``, applies one operator of this package to a
whole table and returns its result.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import language_id
from wellspark.llm.chat_format import format_conversations, read_turns, unescape
from wellspark.llm.decontamination import find_questions
from wellspark.llm.ngram_scores import predictability
from wellspark.llm.packing import pack_texts
from wellspark.llm.personal_data import find_personal_data
from wellspark.llm.quality import quality_verdicts
from wellspark.llm.repeated_strings import remove_repeats
from wellspark.llm.secret_scan import find_secrets
from wellspark.llm.simhash import near_duplicates
from wellspark.llm.text_columns import map_batches, utf8_texts
from wellspark.llm.token_alignment import GROUPED, align_tokens, link_counts, link_sums
from wellspark.llm.token_files import read_token_files, tokenized, write_token_files
from wellspark.llm.turn_repair import repair_conversations
from wellspark.sources.storage import new_run_dir, stored

#: The id that ends each packed document.
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_ranks() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: spans of each of the given kinds, a digest of these, and all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[_counted(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    A third, chosen by a checksum of the doc_id, is held out of the learning.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of what bears loss."""

    def make(batch: pa.RecordBatch) -> dict:
        rows = []
        for text, spans in zip(utf8_texts(batch["text"]), batch["loss"].to_pylist(), strict=True):
            said = read_turns(text)
            learned = b"".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            every = b"".join(role + b"\n" + words + b"\n" for role, words in said)
            digests = hashlib.sha256(every).hexdigest(), hashlib.sha256(learned).hexdigest()
            rows.append((len(said), digests[0], len(learned.decode()), digests[1], len(text.decode())))
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return {"conv_id": batch["conv_id"]} | {k: pa.array(v) for k, v in zip(names, zip(*rows, strict=True), strict=True)}

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_batches(format_conversations(turns), make, f"conv_id {dict(turns.dtypes)['conv_id']}, {schema}")


def repaired_digests(turns: DataFrame) -> DataFrame:
    """Faults and edits of every conversation, with a digest of its repaired turns."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(said, "\n").cast("binary"), 256)).drop("turns")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed of every document because it stands earlier in the corpus."""
    found = remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_texts(table(spark, folder, "documents"), tokenizer_ranks(), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files and read them back: place, length and checksum of each."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(tokenized(table(spark, folder, "documents"), tokenizer, END_ID, "<u2"), path, "<u2")
    found = read_token_files(spark, path)
    n_tokens = (F.length("ids") / 4).cast("long")
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


@cache
def _listed_ids(n: int) -> np.ndarray:
    """Ids as text, each followed by a comma, by ``|`` and by ``;``."""
    return np.array([f"{i}{sign}" for i in range(n) for sign in ",|;"], object)


def _group_digests(batch: pa.RecordBatch) -> dict:
    """Sizes and a digest of the groups of aligned texts; without groups the digest is empty."""
    listed, rows = _listed_ids(1 << 16), []
    for a, b, *marks in zip(*(batch[c].to_pylist() for c in GROUPED), strict=True):
        ids = [np.frombuffer(side, "<u2").astype(np.int64) for side in (a, b)]
        ends = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(i)).astype(np.int64) for m, i in zip(marks, ids)]
        # Ids of a group follow each other, first those of one vocabulary, then those of the other.
        places = np.concatenate([2 * (np.cumsum(end) - end) + side for side, end in enumerate(ends)])
        signs = np.concatenate([3 * i + end * (side + 1) for side, (i, end) in enumerate(zip(ids, ends))])
        text = "".join(listed[signs[np.argsort(places, kind="stable")]].tolist())
        rows.append((len(ids[0]), len(ids[1]), int(ends[0].sum()), hashlib.sha256(text[:-1].encode()).hexdigest() if text else ""))
    names = ("n_a", "n_b", "n_groups", "groups_sha256")
    return {"row": batch["row"], "doc_id": batch["doc_id"]} | {k: pa.array(v) for k, v in zip(names, zip(*rows, strict=True), strict=True)}


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how common their links are in all of them."""
    vocabularies = tokenizer_ranks(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = stored(align_tokens(table(spark, folder, "documents"), *vocabularies))
    sums = link_sums(aligned, stored(link_counts(aligned, *vocabularies)), *vocabularies)
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
    return map_batches(aligned, _group_digests, schema).join(sums, "row").drop("row")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts, a digest of the known forms, and spans."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    return span_digest(found, "secrets", ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    return span_digest(found, "spans", ("email", "ip", "card", "phone"))


def document_predictability(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document follow from the other documents."""
    return predictability(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_verdicts(table(spark, folder, "documents"))


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents, also with other names and numbers."""
    return find_questions(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
