"""Near-duplicate documents by SimHash fingerprints, compared at covering-code anchors.

A fingerprint is 64 bits, so all fingerprints are points of a 64-dimensional
cube. The anchors are the words of a perfect-code product that covers the cube
with radius 8: every point has exactly one nearest anchor. Two fingerprints
within the bit limit have a point half way between them, so each fingerprint is
sent to the nearest anchor of every point within half the limit of it (all of
these anchors lie within the covering radius plus half the limit), and any
linked pair meets at the anchor of its half-way point.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.components import connected_components
from wellspark.llm.text_columns import map_batches, utf8_texts
from wellspark.sources.storage import checkpointed

#: Length and generator polynomial of the perfect cyclic codes over the 64 bits:
#: two Golay codes (radius 3), a Hamming code and a repetition code (radius 1).
CODES = ((23, 0b110001110101), (23, 0b110001110101), (15, 0b10011), (3, 0b111))

#: Shingles hashed at a time, which bounds the memory a very long text takes.
SHINGLE_BLOCK = 1 << 18

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    Letters A-Z are lowered and words split at ASCII white space. A bit is set
    if it is set in more than half of the shingles' XXH64 values (seed 42);
    repeated shingles count each time. A text of fewer words has one shingle.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(tokens) - words + 1, 1)
    starts, ends = starts[:count], ends[-count:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros((8, 256), np.int64)
    for at in range(0, count, SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK].tolist(), ends[at : at + SHINGLE_BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_bits = 2 * (ones @ _BYTE_BITS).ravel() > count
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed 64-bit integer."""

    def make(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, words) for t in utf8_texts(batch["text"])], np.uint64)
        return {"doc_id": batch["doc_id"], "fingerprint": pa.array(values.view(np.int64))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, fingerprint long")


@cache
def _decoder() -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Syndromes of each byte of a word, and per code its syndrome's shift and correction."""
    unit = np.zeros(64, np.uint64)
    corrections, at, shift = [], 0, 0
    for length, generator in CODES:
        degree = generator.bit_length() - 1
        remainders, value = [], 1
        for _ in range(length):
            remainders.append(value)
            value <<= 1
            if value >> degree:
                value ^= generator
        unit[at : at + length] = np.array(remainders, np.uint64) << np.uint64(shift)
        table, weight, left = np.zeros(1 << degree, np.uint64), 1, (1 << degree) - 1
        while left:
            for bits in combinations(range(length), weight):
                syndrome = 0
                for bit in bits:
                    syndrome ^= remainders[bit]
                table[syndrome] = sum(1 << (at + bit) for bit in bits)
                left -= 1
            weight += 1
        corrections.append((shift, table))
        at, shift = at + length, shift + degree
    by_byte = np.zeros((8, 256), np.uint64)
    for bit in range(64):
        values = np.where(_BYTE_BITS[:, bit % 8] == 1, unit[bit], np.uint64(0))
        by_byte[bit // 8] ^= values
    return by_byte, corrections


def nearest_anchors(points: np.ndarray) -> np.ndarray:
    """The anchor nearest to each 64-bit point."""
    by_byte, corrections = _decoder()
    syndromes = np.zeros(points.shape, np.uint64)
    for k in range(8):
        syndromes ^= by_byte[k][(points >> np.uint64(8 * k)) & np.uint64(255)]
    anchors = points.copy()
    for shift, table in corrections:
        anchors ^= table[(syndromes >> np.uint64(shift)) & np.uint64(len(table) - 1)]
    return anchors


def anchor_rows(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and fingerprints, one pair for each anchor a fingerprint is sent to."""
    flips = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), n)]
    near = np.sort(nearest_anchors(values[:, None] ^ np.array(flips, np.uint64)), axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    return near[new], np.repeat(values, new.sum(1))


def linked(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all values of one anchor that are within the limit of each other.

    A value is left out once it is reached, so there are fewer links than values.
    """
    while len(values):
        reached, values = values[:1], values[1:]
        while len(reached) and len(values):
            at, reached = reached[0], reached[1:]
            close = np.bitwise_count(values ^ at) <= max_bits
            if close.any():
                found = values[close]
                yield found, np.full(len(found), at)
                reached, values = np.concatenate((reached, found)), values[~close]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``(node, root)`` links between fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` holds each fingerprint once. Not every such pair is returned,
    but the links connect the same fingerprints as all pairs would.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 4096):
                anchors, copies = anchor_rows(values[at : at + 4096], max_bits)
                yield pa.RecordBatch.from_pydict({"anchor": anchors.view(np.int64), "fingerprint": copies.view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(ends: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.concatenate(([0], ends[:-1]))
            found = [x for a, b in zip(starts, ends, strict=True) if b - a > 1 for x in linked(values[a:b], max_bits)]
            if found:
                node, root = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({"node": node, "root": root})

        for batch in batches:
            anchors = np.concatenate((anchors, batch["anchor"].to_numpy(zero_copy_only=False)))
            values = np.concatenate((values, batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)))
            ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if len(ends):
                yield from links(ends)
                anchors, values = anchors[ends[-1] :], values[ends[-1] :]
        if len(anchors):
            yield from links(np.array([len(anchors)]))

    return (
        distinct.select("fingerprint")
        .mapInArrow(spread, "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "node long, root long")
    )


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links. Only
    distinct fingerprints are compared, so copies cost one row each. A null text
    counts as one without words, whose fingerprint is 0 and linked like any
    other. A null doc_id keeps its row and is never a component's id. Rows that
    repeat a doc_id are each kept.
    """
    prints = checkpointed(fingerprints(docs, words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = checkpointed(rooted.join(lowest, "root").select("fingerprint", "component_id"))
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
