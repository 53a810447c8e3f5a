"""Aligning the tokens that two tokenizers cut the same texts into.

Tokens of both end together at some bytes of a text. These common ends cut both
lists of ids into groups that cover the same bytes. Within a group, every pair of
tokens that share a byte is linked, and counting links over the whole corpus tells
which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.packing import SPLIT
from wellspark.llm.text_columns import utf8_texts

#: Bytes of text that a task aligns at a time, which bounds its memory.
PART_BYTES = 1 << 22
#: Pairs of ids whose counts are sent to the tasks at once.
PAIRS_SENT = 1 << 21
#: A single space between words. No piece of either tokenizer goes from a word over
#: it to the next one, so a word behind its space has the same tokens everywhere.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
GROUPED = ("a", "b", "a_ends", "b_ends")


@cache
def _byte_pairs(ranks: bytes):
    """Encoder and token bytes of a byte-pair vocabulary."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return encoding.encode_ordinary, [token for token, _ in sorted(merges.items(), key=lambda item: item[1])]


@cache
def _pieces(model: bytes):
    """Encoder and token bytes of a sentence-piece vocabulary; a control piece has none."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)

    def read(i: int) -> bytes:
        if processor.is_byte(i):
            return bytes([int(processor.id_to_piece(i)[3:-1], 16)])
        return b"" if processor.is_control(i) else processor.id_to_piece(i).replace("▁", " ").encode()

    return lambda words: processor.encode(words, num_threads=1), [read(i) for i in range(len(processor))]


def common_cuts(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """After how many tokens of each list a group ends."""
    at_a = dict(zip(ends_a, range(1, len(ends_a) + 1)))
    at_b = dict(zip(ends_b, range(1, len(ends_b) + 1)))
    common = sorted(at_a.keys() & at_b.keys())
    return list(map(at_a.__getitem__, common)), list(map(at_b.__getitem__, common))


def _parts(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, up to ``limit`` in size or a single row."""
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if row > first and held + size > limit:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    yield batch.slice(first)


def _vocabularies(ranks: bytes, model: bytes) -> tuple[list[np.ndarray], str]:
    """Token lengths of both vocabularies, and the numpy type that has room for their ids."""
    lengths = [np.array([len(token) for token in tokens]) for _, tokens in (_byte_pairs(ranks), _pieces(model))]
    return lengths, "<u2" if max(map(len, lengths)) <= 1 << 16 else "<u4"


def _grouped(texts: list[bytes], ranks: bytes, model: bytes) -> dict[str, list[bytes]]:
    """Ids of both tokenizers for every text, and marks where groups end.

    The distinct words are encoded and aligned one after the other, as if they were
    one text; every text then takes the tokens of its words from there.
    """
    (encode_a, bytes_a), (encode_b, bytes_b) = _byte_pairs(ranks), _pieces(model)
    lengths, kind = _vocabularies(ranks, model)
    cut = [BETWEEN_WORDS.split(text.decode()) for text in texts]
    places: dict[str, int] = {}
    which = np.array([places.setdefault(word, len(places)) for words in cut for word in words], np.int64)
    spoken = [f" {word}" for word in places]
    both = list(map(encode_a, spoken)), encode_b(list(places))
    said = [
        b"".join(map(bytes_a.__getitem__, a)) == b"".join(map(bytes_b.__getitem__, b)) == word.encode() for a, b, word in zip(*both, spoken)
    ]
    both = [[ids if known else [] for ids, known in zip(side, said)] for side in both]
    ids = [np.fromiter(chain.from_iterable(side), kind) for side in both]
    cuts = common_cuts(*(np.cumsum(length[found]).tolist() for found, length in zip(ids, lengths)))

    last = np.cumsum(list(map(len, cut)))
    unknown = np.concatenate(([0], np.cumsum(~np.array(said)[which])))[np.concatenate(([0], last))]
    whole = (np.diff(unknown) == 0).tolist()
    columns: dict[str, list[bytes]] = dict.fromkeys(GROUPED, [])
    for name, side, found, ends in zip("ab", both, ids, cuts):
        marks = np.zeros(len(found), bool)
        marks[np.array(ends, np.int64) - 1] = True
        sizes = np.array(list(map(len, side)))
        upto, taken = np.cumsum(sizes)[which], sizes[which]
        stops = np.cumsum(taken)
        at = np.repeat(upto - stops, taken) + np.arange(stops[-1])
        bounds = [0, *stops[last - 1].tolist()]
        found, marks = found[at], marks[at]
        spans = [slice(first, end) if known else slice(0) for first, end, known in zip(bounds, bounds[1:], whole)]
        columns[name] = [found[span].tobytes() for span in spans]
        columns[f"{name}_ends"] = [np.packbits(marks[span]).tobytes() for span in spans]
    return columns


def read_groups(a: bytes, b: bytes, a_ends: bytes, b_ends: bytes, kind: str = "<u2") -> list[tuple[list[int], list[int]]]:
    """The ids of both tokenizers in every group of an aligned text."""
    sides = []
    for data, marks in ((a, a_ends), (b, b_ends)):
        ids = np.frombuffer(data, kind)
        cuts = (np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8))) + 1).tolist()
        listed = ids.tolist()
        sides.append([listed[first:last] for first, last in zip([0, *cuts], cuts)])
    return list(zip(*sides, strict=True))


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """``(row, doc_id, a, b, a_ends, b_ends)`` for all texts of ``docs(doc_id, text)``.

    ``ranks_file`` is a byte-pair vocabulary with one base64 token and its rank a
    line (A); ``model_file`` is a sentence-piece model (B), which puts a space
    before a text, so A reads the text behind a space too. ``a`` and ``b`` have the
    ids of both, of 16 bits if both vocabularies fit, else of 32; the ends have a
    bit per id that is set where a group ends. ``read_groups`` reads them. All are
    empty for a null or empty text, and where the bytes of the tokens are not those
    of the text. ``row`` numbers the rows, as a doc_id may be null or repeat.
    Strings of control tokens are plain text.
    """
    with open(ranks_file, "rb") as a, open(model_file, "rb") as b:
        ranks, model = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for part in _parts(batch, sizes, PART_BYTES) if batch.num_rows else ():
                made = {name: pa.array(values, pa.binary()) for name, values in _grouped(utf8_texts(part["text"]), ranks, model).items()}
                yield pa.RecordBatch.from_pydict({"row": part["row"], "doc_id": part["doc_id"]} | made)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    columns = ", ".join(f"{c} binary" for c in GROUPED)
    return rows.mapInArrow(run, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, {columns}")


def _links(sides: list[list[bytes]], lengths: list[np.ndarray], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Every link as ``a << 32 | b``, and how many links there are up to the end of each row.

    Between two neighbouring ends of either tokenizer lies one link.
    """
    ids = [np.frombuffer(b"".join(side), kind) for side in sides]
    ends = [np.concatenate(([0], np.cumsum(length[found]))) for found, length in zip(ids, lengths)]
    stops = np.zeros((2, int(ends[0][-1]) + 1), bool)
    for side, end in zip(stops, ends):
        side[end[1:]] = True
    at = np.flatnonzero(stops[0] | stops[1])
    a, b = (found[(np.cumsum(side, dtype=np.int32) - side)[at]].astype(np.int64) for found, side in zip(ids, stops))
    tokens = np.cumsum([len(row) for row in sides[0]]) // np.dtype(kind).itemsize
    return a << 32 | b, np.searchsorted(at, ends[0][tokens], "right")


def _link_parts(batches: Iterator[pa.RecordBatch], lengths: list[np.ndarray], kind: str) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            for part in _parts(batch, pc.binary_length(batch["a"]).to_numpy(), PART_BYTES // 4):
                yield part, *_links([part[side].to_pylist() for side in "ab"], lengths, kind)


def _read_vocabularies(ranks_file: str, model_file: str) -> tuple[list[np.ndarray], str]:
    with open(ranks_file, "rb") as a, open(model_file, "rb") as b:
        return _vocabularies(a.read(), b.read())


def link_counts(aligned: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """``(pair, count, best)``: how many links of the corpus join two ids.

    ``pair`` is ``a << 32 | b``; ``best`` marks the pairs with the highest count of
    their ``b``. ``aligned`` is what ``align_tokens`` returns.
    """
    vocabularies = _read_vocabularies(ranks_file, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links, _ in _link_parts(batches, *vocabularies):
            pairs, counts = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "count": counts})

    counts = aligned.select("a", "b").mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    return counts.withColumn("b", b).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_sums(aligned: DataFrame, counts: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` of every row of ``aligned``, given its ``link_counts``.

    The counts go to the tasks in shares of about ``PAIRS_SENT`` pairs, each with
    a pass over the rows, so no task holds all of them and no text is shuffled.
    Both tables should be stored ones.
    """
    vocabularies = _read_vocabularies(ranks_file, model_file)
    n_shares = counts.count() // PAIRS_SENT + 1

    def summed(share: int) -> DataFrame:
        sent = counts.where(F.pmod(F.xxhash64("pair"), F.lit(n_shares)) == share).toArrow().sort_by("pair")
        # The first entry stands for all pairs of other shares.
        pairs, count, best = (np.concatenate(([none], sent[c].to_numpy())) for c, none in (("pair", -1), ("count", 0), ("best", False)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, links, upto in _link_parts(batches, *vocabularies):
                distinct, which = np.unique(links, return_inverse=True)
                at = np.searchsorted(pairs, distinct)
                at = np.where(pairs[np.minimum(at, len(pairs) - 1)] == distinct, at, 0)[which]
                sums = {"n_links": at > 0, "n_best": best[at], "count_sum": count[at]}
                upto = np.concatenate(([0], upto))
                totals = {c: np.concatenate(([0], np.cumsum(v, dtype=np.int64)))[upto] for c, v in sums.items()}
                yield pa.RecordBatch.from_pydict({"row": part["row"]} | {c: np.diff(total) for c, total in totals.items()})

        return aligned.select("row", "a", "b").mapInArrow(run, "row long, n_links long, n_best long, count_sum long")

    shares = reduce(DataFrame.union, map(summed, range(n_shares)))
    return shares.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
