"""Token ids of a corpus in compact files that a training loader can read in order.

Ids are replaced by their frequency rank, so the common ones are small, and
ranks are written with one to four bytes each. The lengths of four ranks share
a control byte; control bytes stand apart from the data, so a block is decoded
by table lookup without a loop over its ids.

A folder of token files holds

- ``ids_by_rank``: unsigned 32-bit ids, the most frequent first;
- ``ids-*``: blocks of whole documents. A block has four 64-bit numbers (how many
  documents, ids, control bytes and data bytes it has), then per document a
  64-bit doc_id, a byte that is 0 where the doc_id is null and a 64-bit count of
  ids, then the control bytes and the data;
- ``files.json``: names and sizes of the files in order, written last. What is
  not listed there belongs to a failed attempt.

All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from wellspark.llm.text_columns import map_batches
from wellspark.sources.storage import stored

#: Ids that a block holds at least, unless its file ends.
BLOCK_IDS = 1 << 18

#: Of each control byte: the lengths of its four ranks, where each starts, and their sum.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
STARTS = np.cumsum(LENGTHS, axis=1) - LENGTHS
SUMS = LENGTHS.sum(axis=1)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data of unsigned 32-bit numbers, filled up with zeros to a multiple of four."""
    ranks = np.concatenate((ranks, np.zeros(-len(ranks) % 4, ranks.dtype))).astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]


def decode(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` numbers behind control bytes and data."""
    sums = SUMS[control]
    at = ((np.cumsum(sums) - sums)[:, None] + STARTS[control]).ravel()[:n]
    padded = np.concatenate((data, np.zeros(4, np.uint8)))
    fours = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    return fours[at] & MASKS[LENGTHS[control].ravel()[:n]]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _read(path: str) -> bytes:
    store, place = _open(path)
    with store.open_input_stream(place) as file:
        return file.read()


def _write(path: str, data: bytes) -> None:
    store, place = _open(path)
    store.create_dir(place.rsplit("/", 1)[0])
    with store.open_output_stream(place) as file:
        file.write(data)


@dataclass
class TokenFile(WriterCommitMessage, InputPartition):
    """A finished file: its place in the order, its name, its ids and, once listed, the ids before it."""

    place: int
    name: str
    n_ids: int
    start: int = 0


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, kind: str, block_ids: int):
        self.path, self.kind, self.block_ids = path, kind, block_ids

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TokenFile:
        by_rank = np.frombuffer(_read(f"{self.path}/ids_by_rank"), "<u4")
        ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
        ranks[by_rank] = np.arange(len(by_rank))
        done = TokenFile(TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}", 0)
        store, place = _open(f"{self.path}/{done.name}")
        with store.open_output_stream(place) as file:
            names, texts, held = [], [], 0

            def flush() -> None:
                sizes = np.array([len(t) for t in texts], "<i8")
                control, data = encode(ranks[np.concatenate(texts)])
                file.write(np.array([len(names), sizes.sum(), len(control), len(data)], "<i8").tobytes())
                file.write(np.array([n or 0 for n in names], "<i8").tobytes())
                file.write(np.array([n is not None for n in names], np.uint8).tobytes())
                for part in (sizes, control, data):
                    file.write(part.tobytes())

            for batch in iterator:
                for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                    names.append(name)
                    texts.append(np.frombuffer(ids, self.kind))
                    held += len(texts[-1])
                    if held >= self.block_ids:
                        flush()
                        done.n_ids += held
                        names, texts, held = [], [], 0
            if names:
                flush()
                done.n_ids += held
        return done

    def commit(self, messages: list[TokenFile]) -> None:
        files = sorted((m for m in messages if m), key=lambda m: m.place)
        _write(f"{self.path}/files.json", json.dumps([{"name": f.name, "ids": f.n_ids} for f in files]).encode())


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[TokenFile]:
        parts, start = [], 0
        for place, file in enumerate(json.loads(_read(f"{self.path}/files.json"))):
            parts.append(TokenFile(place, file["name"], file["ids"], start))
            start += file["ids"]
        return parts or [TokenFile(0, "", 0)]

    def read(self, partition: TokenFile) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        by_rank, start = np.frombuffer(_read(f"{self.path}/ids_by_rank"), "<u4"), partition.start
        store, place = _open(f"{self.path}/{partition.name}")
        with store.open_input_stream(place) as file:
            take = lambda n, kind: np.frombuffer(file.read(n * np.dtype(kind).itemsize), kind)
            while len(head := take(4, "<i8")):
                n_docs, n_ids, n_control, n_data = head.tolist()
                names, known, sizes = take(n_docs, "<i8"), take(n_docs, np.uint8), take(n_docs, "<i8")
                ids = by_rank[decode(take(n_control, np.uint8), take(n_data, np.uint8), n_ids)]
                ends = np.cumsum(sizes)
                bounds = np.concatenate(([0], ends)) * 4
                texts = pa.Array.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(names, mask=known == 0), "start": start + ends - sizes, "ids": texts.cast(pa.binary()),
                })
                start += n_ids


class TokenFiles(DataSource):
    """Spark data source ``token_files`` over one folder, given by the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options["path"], self.options["kind"], int(self.options["blockids"]))


#: A common kind of word, which lower case and composed characters leave in one piece, and a sign behind it.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
#: Characters that stand for the bytes 0 to 255 in byte-level vocabularies: the printable ones for themselves.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: b if b in PRINTABLE else 256 + sum(o not in PRINTABLE for o in range(b)) for b in range(256)}


@cache
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _word_ids(definition: str, words: list[str]) -> list[list[int]]:
    """Ids of every word; plain ones go straight to the vocabulary's merges."""
    tokenizer = _tokenizer(definition)
    merge, signs = tokenizer.model.tokenize, {"": []}
    found, others = [], []
    for word in words:
        plain = PLAIN.fullmatch(word)
        if not plain:
            others.append(len(found))
            found.append([])
            continue
        letters, sign = plain.groups()
        if sign not in signs:
            signs[sign] = [t.id for t in merge(sign)]
        found.append([t.id for t in merge(letters.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS))] + signs[sign])
    for i, encoded in zip(others, tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False), strict=True):
        found[i] = encoded.ids
    return found


def token_ids(definition: str, texts: pa.Array) -> list[np.ndarray]:
    """Ids of every text; each distinct word is encoded once."""
    words = pc.split_pattern_regex(texts.cast(pa.large_string()), r"[ \t\n\r]+")
    distinct = words.flatten().dictionary_encode()
    encoded = _word_ids(definition, distinct.dictionary.to_pylist())
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    firsts = np.cumsum(sizes) - sizes
    every = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
    which, bounds = distinct.indices.to_numpy(), words.offsets.to_numpy()
    found = []
    for first, last in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0]):
        word = which[first:last]
        size = sizes[word]
        found.append(every[np.repeat(firsts[word] - np.cumsum(size) + size, size) + np.arange(size.sum())])
    return found


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """``(doc_id, ids)`` of all texts of ``docs(doc_id, text)``; each ends with ``end_id``.

    ``tokenizer_file`` defines a byte-level tokenizer that drops white space,
    lower-cases, composes characters and splits letters from signs. ``kind`` is
    the numpy type that ``ids`` holds, which must have room for its vocabulary. A
    null text has the end id only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    if _tokenizer(definition).get_vocab_size() > np.iinfo(kind).max:
        raise ValueError(f"{tokenizer_file} has more ids than {kind} holds")

    def make(batch: pa.RecordBatch) -> dict:
        texts = token_ids(definition, pc.fill_null(batch["text"], ""))
        return {"doc_id": batch["doc_id"], "ids": pa.array([np.append(t, end_id).astype(kind).tobytes() for t in texts], pa.binary())}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), make, "doc_id long, ids binary")


def _counts(tokens: DataFrame, kind: str) -> DataFrame:
    """``(id, count)``; every task sends each id once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "count": total[seen]})

    return tokens.select("ids").mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(tokens: DataFrame, path: str, kind: str = "<u4", block_ids: int = BLOCK_IDS) -> None:
    """Write ``tokens(doc_id, ids)``, ids being of the numpy type ``kind``, in ascending order of doc_id.

    Null doc_ids come first; rows that share one are ordered by a hash of their
    ids. An empty table gives a folder without documents. ``path`` is a new
    folder on storage that all executors share. The ranks of all ids pass through the
    driver, which a vocabulary bounds.
    """
    tokens = stored(tokens)
    by_rank = [row.id for row in _counts(tokens, kind).orderBy(F.desc("count"), "id").select("id").collect()]
    _write(f"{path}/ids_by_rank", np.array(by_rank, "<u4").tobytes())
    tokens.sparkSession.dataSource.register(TokenFiles)
    order = ["doc_id", F.xxhash64("ids")]
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.format("token_files").option("kind", kind).option("blockids", block_ids).mode("append").save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document; ``start`` counts the ids of all documents before it."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)
