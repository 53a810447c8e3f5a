"""Removing long strings that already stand earlier in the corpus.

Every string of ``LENGTH`` bytes has an anchor: of the shorter strings in it, the
one with the smallest hash. Equal strings have equal anchors at the same place,
so only texts around an anchor that occurs twice can repeat anything. Such a
passage reaches as far as the strings that share the anchor. Equal passages are
brought together first. The different passages of one anchor are then sorted by
suffix, which puts equal strings side by side; the earliest of them stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.suffix_array import suffix_array
from wellspark.llm.text_columns import map_batches, utf8_texts
from wellspark.sources.storage import stored

LENGTH = 100
ANCHOR = 50
#: Strings that can share an anchor; one bit each in a 64-bit number.
SHARING = LENGTH - ANCHOR + 1
#: Different passages of one anchor that one task sorts; more are split by their strings.
SORTED_PASSAGES = 1000
#: Bytes of a text hashed at a time.
BLOCK = 1 << 20

#: Bytes that no UTF-8 text holds: they stand for a passage's anchor and for its end.
ANCHOR_MARK, END_MARK = b"\xff", b"\xfe"

_FACTOR = 0x9E3779B97F4A7C15
_DOCUMENT = ["doc_id", "crc"]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, and a number for each byte."""
    powers = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        row = np.full(BLOCK + LENGTH, factor, np.uint64)
        row[0] = 1
        powers.append(np.multiply.accumulate(row))
    return *powers, np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def _block_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    powers, inverse, numbers = _powers()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(numbers[text] * powers[: len(text)], out=sums[1:])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(text) - ANCHOR + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    place = np.uint64(2 * BLOCK - 1)
    lowest, width = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < SHARING:
        step = min(width, SHARING - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    at = (lowest & place).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    return hashes[at[first]].view(np.int64), first, np.diff(np.append(first, len(at))), at[first]


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with a common anchor: its hash, the first string, their number, the anchor's place.

    Every string of ``LENGTH`` bytes belongs to exactly one run.
    """
    codes = np.frombuffer(text, np.uint8)
    found = [np.zeros((4, 0), np.int64)]
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        hashes, first, count, place = _block_anchors(codes[at : at + BLOCK + LENGTH - 1])
        found.append(np.stack((hashes, first + at, count, place + at)))
    return tuple(np.concatenate(found, axis=1))


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """``(anchor, doc_id, crc, start, strings)`` per run, ``strings`` with one bit for each."""

    def make(batch: pa.RecordBatch) -> dict:
        texts = utf8_texts(batch["text"])
        found = [anchors(t) for t in texts]
        sizes = [len(x[0]) for x in found]
        hashes, starts, counts, _ = np.concatenate([np.stack(x) for x in found], axis=1)
        return {
            "anchor": hashes, "doc_id": batch["doc_id"].take(pa.array(np.repeat(np.arange(len(texts)), sizes))),
            "crc": np.repeat(np.array([zlib.crc32(t) for t in texts], np.int64), sizes),
            "start": starts, "strings": (np.int64(1) << counts) - 1,
        }

    return map_batches(docs, make, "anchor long, doc_id long, crc long, start long, strings long")


def _per_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "strings")).alias("runs"))


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Attach a document's runs; a document is known by its doc_id and a checksum of its text."""
    marked = docs.withColumn("crc", F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))
    same = [marked[c].eqNullSafe(runs[c]) for c in _DOCUMENT]
    return marked.join(runs, same[0] & same[1], how).select(marked["doc_id"], marked["crc"], "text", "runs")


def _passages(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Different passages around repeated anchors, each with its first occurrence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, crc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, wanted = text.encode(), {run["start"] for run in runs}
                found = [x for x in zip(*(c.tolist() for c in anchors(text)), strict=True) if x[1] in wanted]
                hashes, starts, counts, places = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(hashes), "doc_id": pa.array([doc_id] * len(found), pa.int64()), "crc": pa.array([crc] * len(found)),
                    "start": pa.array(starts),
                    "passage": pa.array([
                        text[a:m] + ANCHOR_MARK + text[m + ANCHOR : a + n - 1 + LENGTH] for a, n, m in zip(starts, counts, places, strict=True)
                    ]),
                })

    texts = _with_runs(docs, _per_document(repeated), "inner")
    found = texts.mapInArrow(cut, "anchor long, doc_id long, crc long, start long, passage binary")
    return found.groupBy("anchor", "passage").agg(F.min(F.struct(*_DOCUMENT, "start")).alias("first"))


def first_strings(passages: list[tuple[tuple, bytes]]) -> list[int]:
    """Which strings of each passage, as bits, stand nowhere earlier in the others.

    Passages have a common anchor and come with the place of their first string,
    whose last part is its start in its document.
    """
    text = b"".join(passage + END_MARK for _, passage in passages)
    owner = [(who, at) for who, (_, passage) in enumerate(passages) for at in range(len(passage) + 1)]
    bits, before, first = [0] * len(passages), None, None
    for suffix in suffix_array(text):
        who, at = owner[suffix]
        if at + SHARING > len(passages[who][1]):
            continue
        string = text[suffix : suffix + SHARING]
        *document, start = passages[who][0]
        here = (*document, start + at), who, at
        if string != before:
            if first:
                bits[first[1]] |= 1 << first[2]
            before, first = string, here
        first = min(first, here)
    bits[first[1]] |= 1 << first[2]
    return bits


def _lone_passages(passages: DataFrame) -> DataFrame:
    """``(doc_id, crc, start, strings)``: all strings of passages that are alone with their anchor.

    The anchor's mark stands at another place in each string, so no two are equal.
    """
    every = F.expr(f"shiftleft(1L, length(passage) - {SHARING - 1}) - 1")
    return passages.select("first.*", every.alias("strings"))


def _sorted_groups(passages: DataFrame) -> DataFrame:
    """``(doc_id, crc, start, strings)``: strings that stand nowhere earlier, one anchor at a time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), key=lambda row: row[0]):
            places, texts = zip(*((row[1:4], row[4]) for row in group), strict=True)
            order = [((doc_id is not None, doc_id or 0, crc, start), text) for (doc_id, crc, start), text in zip(places, texts, strict=True)]
            doc_ids, crcs, starts = zip(*places, strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()), "crc": pa.array(crcs), "start": pa.array(starts), "strings": pa.array(first_strings(order)),
            })

    return (
        passages.select("anchor", "first.*", "passage").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(run, "doc_id long, crc long, start long, strings long")
    )


def _split_groups(passages: DataFrame) -> DataFrame:
    """The same for anchors with very many passages, whose strings are grouped one by one."""
    at = F.explode(F.sequence(F.lit(0), F.length("passage") - SHARING))
    strings = passages.select("anchor", "first", "passage", at.alias("at")).select(
        "anchor", F.substring("passage", F.col("at") + 1, F.lit(SHARING)).alias("string"),
        F.struct(*[f"first.{c}" for c in _DOCUMENT], (F.col("first.start") + F.col("at")).alias("place"), "at").alias("first"),
    )
    return (
        strings.groupBy("anchor", "string").agg(F.min("first").alias("first"))
        .select("first.doc_id", "first.crc", (F.col("first.place") - F.col("first.at")).alias("start"), F.expr("shiftleft(1L, first.at)").alias("strings"))
    )


def _strings_to_spans(starts: np.ndarray, strings: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by strings that are listed an odd number of times."""
    order = np.argsort(starts)
    starts = starts[order]
    first = np.flatnonzero(np.diff(starts, prepend=-1))
    odd = np.flatnonzero(np.unpackbits(np.bitwise_xor.reduceat(strings[order], first).view(np.uint8), bitorder="little"))
    if not len(odd):
        return []
    at = starts[first][odd // 64] + odd % 64
    gaps = np.flatnonzero(np.diff(at) > LENGTH)
    return list(zip(at[[0, *(gaps + 1)]].tolist(), (at[[*gaps, -1]] + LENGTH).tolist(), strict=True))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists the byte ranges covered by strings of ``LENGTH`` bytes that
    also start earlier: in a document with a smaller doc_id, or further to the
    front. ``kept`` holds the other bytes. Strings are judged on the texts as
    given. A null text is empty; a null doc_id comes first. Rows that share a
    doc_id are ordered by a checksum of their texts, and those that also share
    the text count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = _anchor_rows(docs)
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    repeated = stored(found.join(twice, "anchor", "left_semi").select(*_DOCUMENT, "start", "strings").distinct())
    passages = stored(_passages(docs, repeated))
    sized = passages.join(passages.groupBy("anchor").agg(F.count("*").alias("size")), "anchor")
    first = (
        _lone_passages(sized.where("size = 1"))
        .union(_sorted_groups(sized.where(F.col("size").between(2, SORTED_PASSAGES))))
        .union(_split_groups(sized.where(F.col("size") > SORTED_PASSAGES)))
    )
    runs = stored(_per_document(repeated.union(first)))

    def make(batch: pa.RecordBatch) -> dict:
        texts, removed, kept = utf8_texts(batch["text"]), [], []
        for text, listed in zip(texts, batch["runs"], strict=True):
            spans = _strings_to_spans(*(listed.values.field(c).to_numpy() for c in ("start", "strings"))) if listed.is_valid else []
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            removed.append([{"start": a, "end": b} for a, b in spans])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return {
            "doc_id": batch["doc_id"], "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary()),
        }

    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return map_batches(_with_runs(docs, runs, "left"), make, schema)
