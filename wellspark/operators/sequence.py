"""Ordered scans per key that stay balanced when one key holds most rows.

Row numbers, gap fills and running totals per well are windows partitioned by
the well. That alone would send every row of a well to one task, and an
allocation property can hold a large share of all rows. So a well with more
rows than a task should have is cut into segments along its order:

1. Counting rows per key finds the keys to cut. For each of these, a sample of
   its rows gives bounds, which are stored as a small table. A row's segment
   follows from the bounds alone, so it is the same however often it is computed.
2. Windows partitioned by (key, segment) compute the local row number, fills and
   running totals. Other keys are one segment, and done with that.
3. For the keys that were cut, a table with one row per segment holds row counts,
   sums, first and last known values. A window over it gives every segment what
   comes before and after it, and joining it back gives the exact per-key answer.

The rows themselves are shuffled once and never written. As everything stays a
plan until it is read, columns that a later step does not use are not computed
or read from the input.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wellspark.sources.storage import stored

_SEG = "__seg"
_KV = "__key"
_KN = "__key_null"
_N = "__n"
_ROWS = "__rows"
_OFF = "__offset"

ColumnLike = Column | str

#: Rows of one key that a task may always have; a larger key is cut if it also
#: has more than its share of a shuffle partition.
KEY_ROWS = 100_000

#: Sampled rows behind each bound.
SAMPLED = 20

#: Largest segment summary broadcast to every task, in values (rows times
#: columns); beyond it the summary is joined by a shuffle on (key, segment),
#: which stays balanced because the summary has one row per segment.
SUMMARY_BROADCAST_VALUES = 10_000_000


def _small_side(carry: DataFrame) -> DataFrame:
    """Broadcast the segment summary when its checked size allows."""
    return F.broadcast(carry) if carry.count() * len(carry.columns) <= SUMMARY_BROADCAST_VALUES else carry


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_columns(df: DataFrame, key: str | None) -> dict[str, Column]:
    """A non-null stand-in for the key, plus a null flag, so keys join by '='."""
    if key is None:
        return {_KV: F.lit(0), _KN: F.lit(False)}
    dtype = df.schema[key].dataType
    if isinstance(dtype, StringType):
        default = F.lit("")
    elif isinstance(dtype, NumericType):
        default = F.lit(0).cast(dtype)
    else:
        return {_KV: F.coalesce(F.col(key).cast("string"), F.lit("")), _KN: F.col(key).isNull()}
    return {_KV: F.coalesce(F.col(key), default), _KN: F.col(key).isNull()}


def _sort_key(order: Sequence[Column]) -> Column:
    """Order columns as one value that compares as they sort, nulls last."""
    return F.struct(*[part for i, c in enumerate(order) for part in (c.isNull().alias(f"null{i}"), c.alias(f"value{i}"))])


def _bounds(df: DataFrame, key: str | None, order: Sequence[Column], sizes: DataFrame) -> tuple[DataFrame, Column] | None:
    """Bounds of the segments of every key to cut, and a condition that finds the rows of these keys; None if there are none.

    Bounds are in groups of about the square root of their number, with the first of
    each group beside it, so a row is compared with few of them.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if key is None:
        total = sizes.count()
        limit = max(total / partitions, KEY_ROWS)
        large, cut = F.lit(True), total > limit
    else:
        # One pass gives the total and the keys that may be too large, at most one for every KEY_ROWS rows.
        candidate = F.when(F.col("count") > KEY_ROWS, F.struct(key, "count"))
        total, candidates = sizes.groupBy(key).count().agg(F.sum("count"), F.collect_list(candidate)).first()
        limit = max((total or 0) / partitions, KEY_ROWS)
        found = [r for r in candidates if r["count"] > limit]
        cut = bool(found)
        known = [r[key] for r in found if r[key] is not None]
        large = F.col(key).isin(known) if len(known) == len(found) else F.col(key).isin(known) | F.col(key).isNull()
    if not cut:
        return None
    sample = df.where(large).select(*[c.alias(n) for n, c in _key_columns(df, key).items()], _sort_key(order).alias("at"))
    sample = sample.sample(min(1.0, SAMPLED / limit), seed=1)
    every = sample.groupBy(_KV, _KN).agg(F.array_sort(F.collect_list("at")).alias("at"))
    every = every.withColumn("at", F.filter("at", lambda _, i: i % SAMPLED == SAMPLED // 2))
    group = math.isqrt(partitions) + 1
    firsts = F.sequence(F.lit(0), F.greatest(F.size("at") - 1, F.lit(0)), F.lit(group))
    groups = F.transform(firsts, lambda i: F.struct(F.get("at", i).alias("first"), F.slice("at", i + 1, group).alias("all")))
    return stored(every.where(F.size("at") > 0).select(_KV, _KN, groups.alias("__bounds"))), large


def _segment(at: Column) -> Column:
    """How many bounds of its key lie before a row; 0 without bounds."""
    passed = F.size(F.filter("__bounds", lambda g: g["first"] < at))
    last = F.get("__bounds", passed - 1)["all"]
    within = F.size(F.filter(last, lambda bound: bound < at))
    full = F.size(F.get("__bounds", F.lit(0))["all"])
    return F.when(F.col("__bounds").isNotNull() & (passed > 0), (passed - 1) * full + within).otherwise(0)


def ordered_scan(
    df: DataFrame,
    key: str | None,
    order: Sequence[ColumnLike],
    *,
    index: str | None = None,
    fill_up: Sequence[str] = (),
    fill_down: Sequence[str] = (),
    fill_up_then_down: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    skip_nulls: bool = False,
    at_index: Mapping[str, tuple[str, int]] | None = None,
    next_known: Mapping[str, str] | None = None,
    previous_known: Mapping[str, str] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Per-key ordered calculations, in ascending ``order`` with nulls last.

    ``key=None`` treats the whole table as one series, still in parallel.

    - ``index``: name of a column numbering each key's rows from 1.
    - ``fill_up``: a null takes the next known value of the key.
    - ``fill_down``: a null takes the previous known value of the key.
    - ``fill_up_then_down``: the next known value, else the previous one.
    - ``totals``: ``{out: source}`` running sums. A total turns null from the
      first missing value on, or, with ``skip_nulls``, skips missing values and
      is null only while nothing is known yet.
    - ``at_index``: ``{out: (total, n)}`` puts the running total ``total`` as it
      stands at row ``n`` on every row of the key (null if the key is shorter).
    - ``next_known``, ``previous_known``: ``{out: source}`` puts the nearest known
      value of the key's later or earlier rows on a row, whatever the row itself has.

    ``sizes`` may name a table with the key column that has about as many rows of
    each key and is cheaper to count than ``df``.

    ``order`` must break ties between rows that differ in any filled column;
    rows tied on it are numbered in an unspecified order.
    """
    totals = dict(totals or {})
    at_index = dict(at_index or {})
    next_known = dict(next_known or {})
    previous_known = dict(previous_known or {})
    for out, (total_name, n) in at_index.items():
        if total_name not in totals:
            raise ValueError(f"{out}: {total_name!r} is not one of the running totals")
        if n < 1:
            raise ValueError(f"{out}: row number must be at least 1")
    filled = [*fill_up, *fill_down, *fill_up_then_down]
    if len(set(filled)) != len(filled):
        raise ValueError("a column may be filled in one direction only")
    order_cols = [_col(o) for o in order]
    forward = [o.asc_nulls_last() for o in order_cols]
    backward = [o.desc_nulls_first() for o in order_cols]
    part = [_KV, _KN, _SEG]
    cut = _bounds(df, key, order_cols, df if sizes is None else sizes)

    running = Window.partitionBy(*part).orderBy(*forward).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reverse = Window.partitionBy(*part).orderBy(*backward).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part).orderBy(*forward).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earlier = Window.partitionBy(*part).orderBy(*forward).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*part).orderBy(*backward).rowsBetween(Window.unboundedPreceding, -1)
    downs = [*fill_down, *fill_up_then_down]
    ups = [*fill_up, *fill_up_then_down]

    local_exprs: dict[str, Column] = {
        _N: F.count(F.lit(1)).over(running),
        _ROWS: F.count(F.lit(1)).over(whole),
    }
    for c in downs:
        local_exprs[f"__down_{c}"] = F.last(c, ignorenulls=True).over(running)
    for c in ups:
        local_exprs[f"__up_{c}"] = F.last(c, ignorenulls=True).over(reverse)
    for out, src in totals.items():
        local_exprs[f"__sum_{out}"] = F.sum(src).over(running)
        local_exprs[f"__known_{out}"] = F.count(src).over(running)
    for out, src in next_known.items():
        local_exprs[out] = F.last(src, ignorenulls=True).over(later)
    for out, src in previous_known.items():
        local_exprs[out] = F.last(src, ignorenulls=True).over(earlier)

    # A column filled both ways keeps its earlier value only where no later one
    # exists in the segment.
    segment_fill: dict[str, Column] = {}
    for c in fill_down:
        segment_fill[c] = F.coalesce(F.col(c), F.col(f"__down_{c}"))
    for c in fill_up:
        segment_fill[c] = F.coalesce(F.col(c), F.col(f"__up_{c}"))
    for c in fill_up_then_down:
        later = F.coalesce(F.col(c), F.col(f"__up_{c}"))
        segment_fill[c] = later
        segment_fill[f"__down_{c}"] = F.when(later.isNull(), F.col(f"__down_{c}"))

    def scanned(rows: DataFrame) -> DataFrame:
        """Rows with their segment and the calculations within it."""
        keyed = rows.withColumns(_key_columns(df, key))
        if cut is None:
            keyed = keyed.withColumn(_SEG, F.lit(0))
        else:
            keyed = keyed.join(F.broadcast(cut[0]), [_KV, _KN], "left")
            keyed = keyed.withColumn(_SEG, _segment(_sort_key(order_cols))).drop("__bounds")
        return keyed.withColumns(local_exprs).withColumns(segment_fill).drop(
            *[f"__up_{c}" for c in ups], *[f"__down_{c}" for c in fill_down]
        )

    local = scanned(df)
    if cut is None:
        return _whole_keys(local, [*df.columns, *next_known, *previous_known], index, fill_up_then_down, totals, skip_nulls, at_index, whole)
    cut_rows = scanned(df.where(cut[1]))

    # One pass over the keys that were cut summarises every segment: its first known
    # value is its first row's value filled upwards; its last known value and
    # its sums are those of its last row; the milestones need the running
    # totals of its first rows.
    first = F.col(_N) == 1
    last = F.col(_N) == F.col(_ROWS)
    summary_aggs = [F.max(_ROWS).alias(_ROWS)]
    summary_aggs += [F.max(F.when(first, F.col(c))).alias(f"__seg_first_{c}") for c in ups]
    summary_aggs += [F.max(F.when(last, F.col(c))).alias(f"__seg_last_{c}") for c in fill_down]
    summary_aggs += [
        F.max(F.when(last, F.coalesce(F.col(c), F.col(f"__down_{c}")))).alias(f"__seg_last_{c}")
        for c in fill_up_then_down
    ]
    summary_aggs += [F.max(F.when(first, F.coalesce(src, out))).alias(f"__seg_first_{out}") for out, src in next_known.items()]
    summary_aggs += [F.max(F.when(last, F.coalesce(src, out))).alias(f"__seg_last_{out}") for out, src in previous_known.items()]
    for out in totals:
        summary_aggs += [F.max(F.when(last, F.col(f"__sum_{out}"))).alias(f"__seg_sum_{out}"),
                         F.max(F.when(last, F.col(f"__known_{out}"))).alias(f"__seg_known_{out}")]
    horizon = max((n for _, n in at_index.values()), default=0)
    prefixed = [t for t in totals if any(t == name for name, _ in at_index.values())]
    for out in prefixed:
        for kind in ("sum", "known"):
            summary_aggs.append(
                F.array(*[F.max(F.when(F.col(_N) == j, F.col(f"__{kind}_{out}"))) for j in range(1, horizon + 1)])
                .alias(f"__seg_prefix_{kind}_{out}")
            )
    wanted = first | last | (F.col(_N) <= horizon) if horizon else first | last
    segments = cut_rows.where(wanted).groupBy(*part).agg(*summary_aggs)

    by_key = Window.partitionBy(_KV, _KN)
    before = by_key.orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    after = by_key.orderBy(F.col(_SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs: dict[str, Column] = {_OFF: F.coalesce(F.sum(_ROWS).over(before), F.lit(0)).cast("long")}
    for c in [*downs, *previous_known]:
        carry_exprs[f"__carry_down_{c}"] = F.last(f"__seg_last_{c}", ignorenulls=True).over(before)
    for c in [*ups, *next_known]:
        carry_exprs[f"__carry_up_{c}"] = F.last(f"__seg_first_{c}", ignorenulls=True).over(after)
    for out in totals:
        carry_exprs[f"__carry_sum_{out}"] = F.coalesce(F.sum(f"__seg_sum_{out}").over(before), F.lit(0.0))
        carry_exprs[f"__carry_known_{out}"] = F.coalesce(F.sum(f"__seg_known_{out}").over(before), F.lit(0))
    carry = segments.withColumns(carry_exprs)

    if at_index:
        # The total at row n sits in the one segment whose rows cover n; spread
        # it to every segment of the key.
        milestone_exprs = {}
        for out, (total_name, n) in at_index.items():
            j = (F.lit(n) - F.col(_OFF)).cast("int")
            inside = (j >= 1) & (j <= F.col(_ROWS))
            value = F.col(f"__carry_sum_{total_name}") + F.try_element_at(f"__seg_prefix_sum_{total_name}", j)
            known = F.col(f"__carry_known_{total_name}") + F.try_element_at(f"__seg_prefix_known_{total_name}", j)
            ok = (known > 0) if skip_nulls else (known == F.lit(n))
            milestone_exprs[out] = F.max(F.when(inside & ok, value)).over(by_key)
        carry = carry.withColumns(milestone_exprs)

    # The carry table is small (one row per segment); storing it once lets the
    # size check and the join read it without summarising the rows again.
    carry = stored(carry.drop(*[c for c in carry.columns if c.startswith("__seg_")], _ROWS))
    at_columns = {out: F.max(_reached(total_name, n, skip_nulls)).over(whole) for out, (total_name, n) in at_index.items()}
    local = local.withColumns({f"__own_{out}": c for out, c in at_columns.items()})
    joined = local.drop(_ROWS).join(_small_side(carry), on=part, how="left")

    # A key that was not cut has no row in the carry table: nothing lies before or after it.
    offset = F.coalesce(F.col(_OFF), F.lit(0))
    out_exprs: dict[str, Column] = {}
    if index:
        out_exprs[index] = (offset + F.col(_N)).cast("long")
    for c in [*fill_down, *previous_known]:
        out_exprs[c] = F.coalesce(F.col(c), F.col(f"__carry_down_{c}"))
    for c in [*fill_up, *next_known]:
        out_exprs[c] = F.coalesce(F.col(c), F.col(f"__carry_up_{c}"))
    for c in fill_up_then_down:
        out_exprs[c] = F.coalesce(
            F.col(c), F.col(f"__carry_up_{c}"), F.col(f"__down_{c}"), F.col(f"__carry_down_{c}")
        )
    for out in totals:
        rows = offset + F.col(_N)
        known = F.coalesce(F.col(f"__carry_known_{out}"), F.lit(0)) + F.col(f"__known_{out}")
        value = F.coalesce(F.col(f"__carry_sum_{out}"), F.lit(0.0)) + F.coalesce(F.col(f"__sum_{out}"), F.lit(0.0))
        out_exprs[out] = F.when((known > 0) if skip_nulls else (known == rows), value)
    for out in at_index:
        out_exprs[out] = F.when(F.col(_OFF).isNull(), F.col(f"__own_{out}")).otherwise(F.col(out))
    result = joined.withColumns(out_exprs)
    keep = list(dict.fromkeys([*df.columns, *out_exprs]))
    return result.select(*keep)


def _reached(total: str, n: int, skip_nulls: bool) -> Column:
    """A segment's running total on its row ``n``, null elsewhere and where values are missing."""
    known = F.col(f"__known_{total}")
    return F.when((F.col(_N) == n) & ((known > 0) if skip_nulls else (known == n)), F.col(f"__sum_{total}"))


def _whole_keys(local, columns, index, fill_up_then_down, totals, skip_nulls, at_index, whole) -> DataFrame:
    """The result where every key is one segment."""
    out_exprs: dict[str, Column] = {}
    if index:
        out_exprs[index] = F.col(_N).cast("long")
    for c in fill_up_then_down:
        out_exprs[c] = F.coalesce(F.col(c), F.col(f"__down_{c}"))
    for out in totals:
        known = F.col(f"__known_{out}")
        out_exprs[out] = F.when((known > 0) if skip_nulls else (known == F.col(_N)), F.coalesce(F.col(f"__sum_{out}"), F.lit(0.0)))
    for out, (total, n) in at_index.items():
        out_exprs[out] = F.max(_reached(total, n, skip_nulls)).over(whole)
    return local.withColumns(out_exprs).select(*dict.fromkeys([*columns, *out_exprs]))
