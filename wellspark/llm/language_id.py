"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
#: About so many documents per language are learned from; a table with fewer is used whole.
TRAINING_DOCUMENTS = 3000
#: Added to every count, so an n-gram that a language never showed does not rule it out.
SMOOTHING = 0.1
#: Log-probabilities gathered at a time when scoring.
GATHERED = 1 << 22

_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class Model:
    """Languages, and each n-gram bucket's log-probability in each of them."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 1-, 2- and 3-grams, one row per character, and where each text starts.

    Texts are lowered and anything but letters counts as a space. Two spaces
    before a text and one after it keep n-grams within their text.
    """
    padded = [f"  {t.lower()} " for t in texts]
    codes = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    codes = np.where(letter, codes, np.uint32(32))
    size = len(codes) - 2
    grams, hashed = np.empty((size, 3), np.uint32), np.zeros(size, np.uint32)
    for n in range(3):
        hashed = (hashed ^ codes[n : n + size]) * _FACTORS[n]
        hashed ^= hashed >> np.uint32(15)
        grams[:, n] = hashed & np.uint32(BUCKETS - 1)
    starts = np.cumsum([0, *map(len, padded)])
    return grams, starts


def _blocks(texts: list[str], most: int) -> Iterator[list[str]]:
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def train(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from ``labelled(text, lang)``; rows with a null in either are not used.

    Languages with more than ``per_language`` documents are sampled by a hash of
    the text. Counting is done by Spark; the driver receives one number per
    language and bucket.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model((), np.zeros((BUCKETS, 0), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for block in _blocks(texts, GATHERED):
                    total += np.bincount(ngram_buckets(block)[0].ravel(), minlength=BUCKETS)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": seen.astype(np.int32), "n": total[seen]})

    counted = chosen.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sizes))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    np.add.at(counts, (counted["bucket"], np.searchsorted(languages, counted["lang"].to_numpy(str))), counted["n"])
    return Model(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def score(texts: list[str], model: Model) -> np.ndarray:
    """Probability of each language for each text, all languages being equally likely beforehand."""
    out = []
    for block in _blocks(texts, GATHERED // (3 * max(len(model.languages), 1))):
        grams, starts = ngram_buckets(block)
        total = np.zeros((len(block), len(model.languages)))
        for n in range(3):
            total += np.add.reduceat(model.log_probability[grams[:, n]], starts[:-1], axis=0, dtype=np.float64)
        total = np.exp(total - total.max(1, keepdims=True))
        out.append(total / total.sum(1, keepdims=True))
    return np.concatenate(out)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    The score is the predicted language's probability. A null text, one without
    letters, or a model without languages gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Model(*shared.value)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "").to_pylist()
            spoken = [i for i, t in enumerate(texts) if known.languages and _LETTER.search(t)]
            found, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if spoken:
                chances = score([texts[i] for i in spoken], known)
                found[spoken] = np.array(known.languages, object)[chances.argmax(1)]
                sure[spoken] = chances.max(1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "lang_pred": pa.array(found, pa.string()), "score": sure})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
