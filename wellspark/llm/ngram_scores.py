"""How predictable each document's words are, given all other documents.

Stupid backoff over word pairs: a word after another has the share of the pair
among the occurrences of the first word; a pair that no other document holds
falls back to the word's own share, times ``BACKOFF``. What a document says
itself does not count for it.

Documents are taken in blocks. Each block's n-grams, counted, are dealt over
buckets by hash. A bucket's count table adds up what all blocks hold and is
joined back to the blocks' n-grams, so a frequent n-gram costs one row a block
however often it occurs. Scores are then summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.text_columns import utf8_texts

BACKOFF = 0.4
#: Text in one block; a longer document has one for itself.
BLOCK_BYTES = 16 << 20
#: Text whose n-grams share one bucket.
BUCKET_BYTES = 16 << 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[bytes]]]:
    """Number, doc_ids and texts of each block of a task's documents."""
    number, doc_ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
            if texts and held + len(text) > BLOCK_BYTES:
                yield number, doc_ids, texts
                number, doc_ids, texts, held = number + 1, [], [], 0
            doc_ids.append(doc_id)
            texts.append(text)
            held += len(text)
    if texts:
        yield number, doc_ids, texts


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of each text's words."""
    known: dict[bytes, int] = {}
    hashes, sizes = [], []
    for text in texts:
        words = text.lower().split()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        sizes.append(len(words))
    return np.concatenate(hashes), np.array(sizes, np.int64)


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of the pairs that end at them (0 for a text's first), and each word's text."""
    words, sizes = _word_hashes(texts)
    pairs = np.zeros_like(words)
    pairs[1:] = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    pairs ^= pairs >> np.uint64(32)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    starts = np.cumsum(sizes) - sizes
    pairs[starts[sizes > 0]] = 0
    return words, pairs, np.repeat(np.arange(len(sizes)), sizes)


def _dealt(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted n-grams into buckets, and where each bucket starts."""
    bucket = (grams >> np.uint64(7)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _totals(rows: pa.Table) -> pa.Table:
    """One bucket: for each block's n-grams, how often all blocks together hold them."""
    grams = rows["grams"].combine_chunks()
    _, which = np.unique(grams.flatten().to_numpy(), return_inverse=True)
    total = np.bincount(which, rows["counts"].combine_chunks().flatten().to_numpy()).astype(np.int64)[which]
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, grams)]), pa.int32()), pa.array(total))
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], "totals": lists})


def _own(of: np.ndarray, which: np.ndarray) -> np.ndarray:
    """How often each word's text holds the n-gram at that word."""
    _, inverse, counts = np.unique(of * (which.max(initial=0) + 1) + which, return_inverse=True, return_counts=True)
    return counts[inverse]


def _scores(texts: list[bytes], totals: dict[int, np.ndarray], buckets: int, size: int) -> tuple[np.ndarray, ...]:
    """Words, pairs that other documents hold too, and summed log-scores of each text."""
    words, pairs, of = _ngrams(texts)
    grams, which = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    order, starts = _dealt(grams, buckets)
    known = np.empty(len(grams), np.int64)
    for bucket in np.flatnonzero(np.diff(starts)).tolist():
        known[order[starts[bucket] : starts[bucket + 1]]] = totals[bucket]
    word, pair = which[: len(words)], which[len(words) :]
    alone = known[word] - _own(of, word)
    together = np.where(pairs == 0, 0, known[pair] - _own(of, pair))
    before = np.concatenate(([1], alone[:-1]))
    score = np.log(np.maximum(alone, 1) / max(size, 1)) + np.where(pairs == 0, 0.0, np.log(BACKOFF))
    seen = together > 0
    score[seen] = np.log(together[seen] / np.maximum(before[seen], together[seen]))
    n = len(texts)
    return np.bincount(of, minlength=n), np.bincount(of, seen, n).astype(np.int64), np.bincount(of, score, n)


def predictability(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_known_pairs, score)`` for every row of ``docs(doc_id, text)``, a stored table.

    ``n_known_pairs`` counts the word pairs that another document holds too;
    ``score`` is the mean natural logarithm of the words' backoff scores, null
    for a text without words. Letters A-Z are lowered and words split at ASCII
    white space. A word that no other document holds counts as seen once. Each
    row is a document of its own, also where rows repeat.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _blocks(batches):
            words, pairs, _ = _ngrams(texts)
            grams, counts = np.unique(np.concatenate((words, pairs)), return_counts=True)
            order, starts = _dealt(grams, buckets)
            offsets, held = pa.array(starts, pa.int32()), np.flatnonzero(np.diff(starts))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)).take(pa.array(held)) for x in (grams[order].view(np.int64), counts[order].astype(np.int32))]
            yield pa.RecordBatch.from_pydict({"block": np.full(len(held), block), "bucket": held, "grams": lists[0], "counts": lists[1]})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, texts in _blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": np.full(len(texts), block), "doc_id": pa.array(doc_ids, pa.int64()), "text": pa.array(texts, pa.binary())})

    counted = docs.mapInArrow(count, "block long, bucket long, grams array<long>, counts array<int>")
    totals = counted.groupBy("bucket").applyInArrow(_totals, "block long, bucket long, totals array<long>")
    size = docs.sparkSession.sparkContext.broadcast(_n_words(docs))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        by_bucket = dict(zip(known["bucket"].to_pylist(), (x.values.to_numpy() for x in known["totals"]), strict=True))
        n_words, n_known, total = _scores(texts["text"].to_pylist(), by_bucket, buckets, size.value)
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": texts["doc_id"], "n_words": n_words, "n_known_pairs": n_known, "score": mean})

    placed = docs.mapInArrow(place, "block long, doc_id long, text binary")
    return placed.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, n_known_pairs long, score double"
    )


def _n_words(docs: DataFrame) -> int:
    """Words of all documents."""
    return docs.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0
