"""Repairing conversations whose turns are missing, repeated, empty or cut off.

A sound conversation has an optional system turn, then user and assistant in
turn. Every conversation gets the cheapest edits that make it so, found by
iterative-deepening A*: a depth-first search tries edits in alphabetical order
under a cost bound that grows until a path is accepted, and remembers with
which budget a state has failed. The first accepted path is the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = " \t\n\v\f\r"

#: Costs of the edits Delete, Insert, Keep and Rerole, and of leaving in a turn that is cut off.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5

#: What was said last: nothing, or a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an edit gives to the next turn, and which initials a kept turn may have.
SPEAKS = ("user", "user", "assistant", "user")
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SPOKEN = {"user": USER, "assistant": ASSISTANT}
#: A conversation may end where the assistant has spoken, or be empty.
ENDS = (0, math.inf, math.inf, 0)

#: Turns searched at once; longer conversations are searched stretch by stretch.
STRETCH = 64

#: A turn's fault, which is the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def faults(turns: Sequence[tuple[str, str]]) -> list[int]:
    """The fault of every ``(role, text)``."""
    seen, found = set(), []
    for turn in turns:
        words = turn[1].strip(SPACE)
        if not words:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if words[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _moves(turn: tuple[str, int] | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn (None at the end) as ``(initial, cost, turns used, next state)``, in alphabetical order."""
    spoken = SPOKEN[SPEAKS[state]]
    if turn is None:
        yield "I", INSERT, 0, spoken
        return
    initial, fault = turn
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, spoken
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if initial in KEPT[state]:
            yield "K", KEEP + extra, 1, KEPT[state][initial]
        yield "R", REROLE + extra, 1, spoken


def _search(turns: Sequence[tuple[str, int]], state: int, after: Sequence[float]) -> tuple[int, str, int]:
    """Cost, edits and last state of the cheapest repair, given what each last state costs later on."""
    least = [min(after)]
    for _, fault in reversed(turns):
        least.append(least[-1] + (0 if fault == SOUND else DELETE))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}
    edits: list[str] = []

    def visit(at: int, state: int, left: int) -> int | None:
        if at == len(turns) and after[state] <= left:
            return state
        if left < least[at] or left <= failed.get((at, state), -1):
            return None
        for edit, cost, used, following in _moves(turns[at] if at < len(turns) else None, state):
            if cost <= left:
                edits.append(edit)
                last = visit(at + used, following, left - cost)
                if last is not None:
                    return last
                edits.pop()
        failed[at, state] = left
        return None

    bound = least[0]
    while (last := visit(0, state, bound)) is None:
        bound += 1
    return bound, "".join(edits), last


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of ``(role initial, fault)``; of equal ones the alphabetically first.

    Stretches are searched from the last to the first. What follows a stretch
    enters its search as a cost for each state that the stretch may end in.
    """
    after: Sequence[float] = ENDS
    plans = []
    for first in reversed(range(0, max(len(turns), 1), STRETCH)):
        stretch = turns[first : first + STRETCH]
        plans.append([_search(stretch, state, after) for state in (range(4) if first else (START,))])
        after = [cost for cost, _, _ in plans[-1]]
    state, edits = START, []
    for plan in reversed(plans):
        _, made, state = plan[state]
        edits.append(made)
    return int(after[START]), "".join(edits)


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    rest, state, repaired = iter(turns), START, []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = SPEAKS[state]
        repaired.append((role, text))
        state = KEPT[state][role[:1]]
    return repaired


def _repaired(conversation: object, rows: Iterator[tuple]) -> tuple:
    numbers, turns = [], []
    for _, number, role, text in rows:
        numbers.append(number)
        turns.append((role or "", text or ""))
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(list(zip(initials, found, strict=True)))
    known = {n for n in numbers if n is not None}
    return (
        conversation, max(known) - min(known) + 1 - len(known) if known else 0,
        found.count(BLANK), found.count(DUPLICATE), found.count(TRUNCATED),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, edits, [{"role": role, "text": text} for role, text in apply_edits(turns, edits)],
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``, with its faults and its repair.

    Returned are ``conv_id``; ``gaps``, the numbers missing between the first and
    last ``turn``; how many turns are ``blank``, a ``duplicate`` of an earlier one
    or ``truncated`` (no full stop, exclamation or question mark at the end), each
    turn counted once; ``illegal``, neighbours in a wrong order of roles; ``cost``;
    ``audit``, the initials of the edits; and ``turns``, the repaired conversation.

    Turns are in order of ``turn``, null first, then of role and text. Null roles
    and texts are empty. Rows without a conv_id form one conversation. An empty
    table gives an empty result. A conversation is held by one task, as its
    repair is one row.
    """
    names = ("conv_id", "turn", "role", "text")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    outputs = ("conv_id", *counts, "audit", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = [], 0

        def packed() -> pa.RecordBatch:
            columns = dict(zip(outputs, map(list, zip(*made, strict=True)), strict=True))
            kinds = {"conv_id": conv_type, "audit": pa.string(), "turns": said} | dict.fromkeys(counts, pa.int64())
            return pa.RecordBatch.from_pydict({name: pa.array(values, kinds[name]) for name, values in columns.items()})

        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        first = next(batches, None)
        if first is None:
            return
        conv_type = first.schema.field("conv_id").type
        rows = chain.from_iterable(zip(*(b[c].to_pylist() for c in names), strict=True) for b in chain([first], batches))
        for conversation, its in groupby(rows, itemgetter(0)):
            made.append(_repaired(conversation, its))
            held += len(made[-1][-1]) + 1
            if held >= 4096:
                yield packed()
                made, held = [], 0
        if made:
            yield packed()

    ordered = turns.select(*names).repartition("conv_id").sortWithinPartitions(*names)
    schema = ", ".join([f"conv_id {dict(turns.dtypes)['conv_id']}", *(f"{c} long" for c in counts)])
    return ordered.mapInArrow(run, f"{schema}, audit string, turns array<struct<role:string,text:string>>")
