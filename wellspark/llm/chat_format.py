"""Conversations as training text with a loss mask, and back.

Each turn reads ``<|role|>``, a new line, the text, ``<|end|>`` and a new line.
Control strings inside roles and texts, also those of other common templates,
get a backslash after their first character, which reading removes again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_CONTROL = r"\\*(?:\||>|/?s>|/?INST\])"
_ESCAPE = re.compile(rf"([<\[|])(?={_CONTROL})".encode())
_UNESCAPE = re.compile(rf"([<\[|])\\(?={_CONTROL})".encode())
_TURN = re.compile(rb"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

LOSS_ROLE = "assistant"
#: Bytes copied at a time, which bounds the memory of the scatter indices.
COPIED = 1 << 22


def escape(text: bytes) -> bytes:
    return _ESCAPE.sub(rb"\1\\", text)


def unescape(text: bytes) -> bytes:
    return _UNESCAPE.sub(rb"\1", text)


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _escaped(column: pa.Array) -> pa.Array:
    """Texts as bytes with control strings escaped; null becomes empty."""
    column = pc.fill_null(column, "")
    risky = pc.match_substring_regex(column, r"[<\[|]\\*(\||>|/?s>|/?INST\])")
    column = column.cast(pa.large_binary())
    if not pc.any(risky).as_py():
        return column
    return pc.replace_with_mask(column, risky, pa.array([escape(t) for t in column.filter(risky).to_pylist()], pa.large_binary()))


def _copy(out: np.ndarray, at: np.ndarray, column: pa.Array, which: np.ndarray) -> None:
    """Copy text ``which[i]`` of a column to byte ``at[i]`` of the buffer."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lengths = (offsets[1:] - offsets[:-1])[which]
    ends = np.cumsum(lengths)
    cuts = np.searchsorted(ends, np.arange(COPIED, int(ends[-1]) + COPIED, COPIED), "right") + 1 if len(ends) else []
    first = 0
    for last in np.minimum(cuts, len(which)):
        size = lengths[first:last]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(at[first:last], size) + within] = data[np.repeat(offsets[:-1][which[first:last]], size) + within]
        first = last


def _run_starts(ids: pa.Array) -> np.ndarray:
    """Where runs of equal ids start; null equals null."""
    after, before = ids[1:], ids[:-1]
    one_null = pc.xor(pc.is_valid(after), pc.is_valid(before))
    changed = pc.or_(one_null, pc.fill_null(pc.not_equal(after, before), False))
    return np.concatenate(([0], np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1))


def assemble(rows: pa.Table) -> pa.RecordBatch:
    """Format whole conversations, given as turns in order.

    Segment lengths and their running sum place every header, text and footer in
    one buffer, which becomes the result's text column.
    """
    column = lambda name: pa.concat_arrays(rows[name].chunks)
    ids, texts = column("conv_id"), _escaped(column("text"))
    roles = pc.fill_null(column("role"), "").dictionary_encode()
    role = roles.indices.to_numpy()
    headers = pa.array([b"<|" + t + b"|>\n" for t in _escaped(roles.dictionary).to_pylist()], pa.large_binary())
    footer = pa.array([b"<|end|>\n"], pa.large_binary())
    n = len(ids)
    sizes = np.stack((pc.binary_length(headers).to_numpy()[role], pc.binary_length(texts).to_numpy(), np.full(n, 8)), axis=1)
    ends = np.cumsum(sizes.ravel())
    starts = (ends - sizes.ravel()).reshape(n, 3)
    out = np.empty(int(ends[-1]), np.uint8)
    _copy(out, starts[:, 0], headers, role)
    _copy(out, starts[:, 1], texts, np.arange(n))
    _copy(out, starts[:, 2], footer, np.zeros(n, np.int64))

    first = _run_starts(ids)
    bounds = np.append(starts[first, 0], len(out)).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    bears = np.flatnonzero(np.array([r == LOSS_ROLE for r in roles.dictionary.to_pylist()])[role])
    owner = np.searchsorted(first, bears, "right") - 1
    low = starts[bears, 1] - bounds[owner]
    spans = pa.StructArray.from_arrays([pa.array(low), pa.array(low + sizes[bears, 1])], ["start", "end"])
    mask = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(first)), formatted.cast(pa.string()), mask], ["conv_id", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, text, loss)`` per conversation of ``turns(conv_id, turn, role, text)``.

    ``loss`` lists the byte ranges of ``text`` that hold what the assistant says,
    which are the ones to learn. Turns are in order of ``turn``, null first, then
    of role and text; repeated rows are turns of their own. Null texts and roles
    are empty. Rows without a conv_id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if held and len(_run_starts(pa.concat_arrays([held[-1]["conv_id"][-1:], batch["conv_id"][:1]]))) > 1:
                yield assemble(pa.Table.from_batches(held))
                held = []
            last = int(_run_starts(batch["conv_id"])[-1])
            if last:
                yield assemble(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield assemble(pa.Table.from_batches(held))

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, text string, loss array<struct<start:long,end:long>>"
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)
