"""Packing tokenised texts into fixed-length training sequences.

Vector bin packing under three limits at once: tokens, segments and tokens that
bear loss. A sequence is filled by taking, again and again, the example whose
demand has the largest dot product with the room that is left. What no whole
example fits is filled by cutting one, so only the last sequence of a task is
padded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-pair vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Tokens held by a task before it packs them.
POOL_TOKENS = 1 << 18


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@cache
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """Ids of a text; the end-of-text string in a text is its own token."""
    return np.asarray(_encoding(ranks).encode_to_numpy(text, allowed_special="all"), np.uint32)


class Packer:
    """Places pieces of examples in sequences; state carries over from pool to pool."""

    def __init__(self, limits: Limits):
        self.limits, self.next_sequence = limits, 0
        self._open()

    def _open(self) -> None:
        self.sequence, self.next_sequence, self.offset = self.next_sequence, self.next_sequence + 1, 0
        self.tokens, self.segments, self.loss = self.limits.tokens, self.limits.segments, self.limits.loss_tokens

    def pack(self, sizes: list[int], prompts: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(example, start, length, sequence, offset)`` for examples of the given sizes.

        The first ``prompts[i]`` tokens of example ``i`` bear no loss. Every token
        lies in exactly one piece. The sequence that is open at the end is filled
        further by the next call.
        """
        full = self.limits
        end, prompt = np.array(sizes, np.int64), np.array(prompts, np.int64)
        start = np.zeros(len(end), np.int64)
        if full.loss_tokens >= full.tokens:
            for i in np.flatnonzero(end >= full.tokens).tolist():
                for at in range(0, sizes[i] - full.tokens + 1, full.tokens):
                    yield i, at, full.tokens, self.next_sequence, 0
                    self.next_sequence += 1
                    start[i] = at + full.tokens
        need = end - start
        loss = end - np.maximum(start, prompt)
        left = int(np.count_nonzero(need))
        while left:
            fits = (need <= self.tokens) & (loss <= self.loss) & (need > 0)
            if self.segments == 1:
                fits &= need == self.tokens
            score = need * (self.tokens / full.tokens**2) + loss * (self.loss / full.loss_tokens**2) + 1
            i = int((score * fits).argmax())
            length = int(need[i])
            if not fits[i]:
                i = int(need.argmax())
                free = max(int(prompt[i] - start[i]), 0)
                length = min(int(need[i]), self.tokens, free + self.loss)
            if length:
                yield i, int(start[i]), length, self.sequence, self.offset
                start[i] += length
                need[i] -= length
                rest = int(end[i] - max(start[i], prompt[i]))
                self.tokens -= length
                self.segments -= 1
                self.loss -= int(loss[i]) - rest
                self.offset += length
                loss[i] = rest
                left -= not need[i]
            if not (length and self.tokens and self.segments):
                self._open()


def pack_texts(docs: DataFrame, ranks_file: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Pieces of all texts of ``docs(doc_id, text)``, placed in sequences.

    ``ranks_file`` is a byte-pair vocabulary with one base64 token and its rank a
    line. Each text ends with ``end_id``; a null text has that id only. If
    ``docs`` has a string column ``prompt``, its tokens come first and bear no
    loss. Returned are ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). Each row
    is packed on its own, also where rows repeat.
    """
    with open(os.fspath(ranks_file), "rb") as file:
        ranks = file.read()
    prompt = F.col("prompt") if "prompt" in docs.columns else F.lit("")
    columns = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(prompt, F.lit("")).alias("prompt"))
    ends = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(limits), TaskContext.get().partitionId() << 32
        names, examples, prompts, held = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            pieces = list(packer.pack(list(map(len, examples)), prompts))
            if pieces:
                who, start, length, sequence, offset = np.array(pieces, np.int64).T
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([names[i] for i in who], pa.int64()), "start": start, "length": length,
                    "ids": pa.array([examples[i][a : a + n].tobytes() for i, a, n, _, _ in pieces], pa.binary()),
                    "doc_tokens": np.array([len(examples[i]) for i in who], np.int64),
                    "sequence_id": sequence + first, "offset": offset,
                })

        for batch in batches:
            for name, text, before in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "prompt")), strict=True):
                head = token_ids(ranks, before) if before else ends[:0]
                names.append(name)
                prompts.append(len(head))
                examples.append(np.concatenate((head, token_ids(ranks, text), ends)))
                held += len(examples[-1])
                if held >= POOL_TOKENS:
                    yield from packed()
                    names, examples, prompts, held = [], [], [], 0
        yield from packed()

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return columns.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, schema)
