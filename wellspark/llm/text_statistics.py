"""Counts that describe the words and lines of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.text_columns import map_batches, utf8_texts

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word of a text, equal for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.uint64, len(words))


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    count = len(numbers) - window + 1
    if count < 2:
        return 0
    mixed = numbers * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.zeros(count, np.uint64)
    for k in range(window):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + count]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    covered = np.zeros(len(numbers) + 1, np.int64)
    covered[starts] += 1
    covered[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document, in the documents' order, with its lang and source.

    Words are runs of anything but ASCII white space. ``word_chars`` counts code
    points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the
    lines with a word, ``n_dup_lines`` those equal to an earlier line,
    ``n_repeat_words`` the words in 8-word windows found twice or more, and
    ``n_echoes`` the words equal to the one before. A null text has none of these.
    """

    def make(batch: pa.RecordBatch) -> dict:
        rows = []
        chars = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
        for text, n_chars in zip(utf8_texts(batch["text"]), chars, strict=True):
            words = text.split()
            lines = [x for x in text.split(b"\n") if x.strip()]
            blanks = len(text) - sum(map(len, words))
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            numbers = word_numbers(words)
            echoes = int(np.count_nonzero(numbers[1:] == numbers[:-1]))
            repeats = len(lines) - len(set(lines))
            rows.append((len(words), n_chars - blanks, symbols, len(lines), repeats, repeated_words(numbers), echoes))
        counts = np.array(rows, np.int64).T
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes")
        return {k: batch[k] for k in ("doc_id", "lang", "source")} | {k: pa.array(v) for k, v in zip(names, counts, strict=True)}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"),
        make,
        "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long,"
        " n_dup_lines long, n_repeat_words long, n_echoes long",
    )
