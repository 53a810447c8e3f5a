"""Running folds over the parts of a text, and replacing marked ranges of it.

A fold that collects what it makes copies its list for every item, which takes
quadratic time. Here blocks of items collect on their own and are joined at the
end, so a text with very many matches stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that collect into one list.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def collect_along(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]],
                  prepare: Callable[[Column, Column], Column] | None = None) -> Column:
    """``(at, made)`` after going through ``items`` with a position ``at`` that starts at 0.

    ``step(state, item)`` returns the next position and an array, of the SQL type
    ``kind``, to add to what was made. ``state`` has ``at`` and, where ``prepare``
    is given, ``block``: what that returns for the position and the items of a block.
    """
    prepare = prepare or (lambda at, block: F.lit(None).cast("int"))
    blocks = lambda items: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda first: F.slice(items, first + 1, BLOCK)
    )

    def along(state: Column, item: Column) -> Column:
        return let(F.struct(*step(state, item)), lambda new: F.struct(
            new["col1"].alias("at"), F.concat(state["made"], new["col2"]).alias("made"), state["block"].alias("block")
        ))

    def whole(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(kind).alias("made"), prepare(done["at"], block).alias("block"))
        return let(F.aggregate(block, start, along), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["made"], F.array(new["made"])).alias("made")
        ))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("made"))
    return F.aggregate(let(items, blocks), nothing, whole, lambda done: F.struct(done["at"].alias("at"), F.flatten(done["made"]).alias("made")))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each of the ``spans`` (ordered by start) replaced by ``mark(span)``.

    Positions count code points. A span that starts inside an earlier one only
    extends it.
    """

    def step(state: Column, span: Column) -> tuple[Column, Column]:
        start, end, at = span["start"].cast("int"), span["end"].cast("int"), state["at"]
        kept = F.substring(state["block"]["text"], at - state["block"]["first"] + 1, F.greatest(start - at, F.lit(0)))
        return F.greatest(at, end), F.when(start < at, F.array().cast("array<string>")).otherwise(F.array(kept, mark(span)))

    def stretch(at: Column, block: Column) -> Column:
        last = F.element_at(block, -1)["start"].cast("int")
        return F.struct(at.alias("first"), F.substring(text, at + 1, F.greatest(last - at, F.lit(0))).alias("text"))

    replaced = let(
        collect_along(spans, "array<string>", step, stretch),
        lambda done: F.concat(F.array_join(done["made"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
