"""Finding secrets in texts: known forms, and strings of high entropy.

Known forms are password and token assignments, access keys and long hexadecimal
strings. Besides these, every long run of key-like characters is scanned with a
sliding window. The window's Shannon entropy is kept by counting only the
character that leaves and the one that enters. What reads like words or a UUID
is left alone, and so is a placeholder, but not what stands beside it. All of it is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import collect_along, let, replace_spans

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In the order that spans with equal starts are listed in.
KINDS = ("assign", "access", "hex", "entropy")
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "entropy": r"[A-Za-z0-9+/_=-]{20,}",
}
MIN_VALUE = 6

WINDOW = 20
#: Codes of the characters that a candidate may hold, from + to z.
FIRST_CODE, N_CODES = ord("+"), ord("z") - ord("+") + 1
#: Character classes of a whole candidate, with the bits a character that a window must exceed.
#: A random window of 20 characters has about 3.3 bits in hexadecimal and 4.1 in base 64.
CLASSES = ((r"^[0-9]+$", math.inf), (r"^[0-9A-Fa-f]+$", 2.8), (r"", 3.7))
#: Candidates of these forms are not secrets: without both letters and digits, UUIDs,
#: words or numbers joined by signs.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$"
    r"|^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
    r"|^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?)++$"
)
#: Words that show a placeholder, and how far one reaches: up to a sign, but no further than a usual key.
PLACEHOLDER_WORDS = r"(?i:example|sample|dummy|placeholder|changeme|xxxx|12345678|abcdefgh)"
PLACEHOLDER = rf"[A-Za-z0-9]{{0,40}}{PLACEHOLDER_WORDS}[A-Za-z0-9]{{0,40}}"


def _spans(text: Column, kind: str) -> Column:
    """Array of ``(start, order, end, kind, value)`` of a pattern's matches, in code points."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.split(text, PATTERNS[kind], -1)
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    span = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"

    def step(state: Column, pair: Column) -> tuple[Column, Column]:
        first = state["at"] + pair["gap"]
        last = first + F.length(pair["value"])
        found = F.struct(
            first.alias("start"), F.lit(KINDS.index(kind)).alias("order"), last.alias("end"),
            F.lit(kind).alias("kind"), pair["value"].alias("value"),
        )
        return last, F.array(found)

    matched = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(PATTERNS[kind]), collect_along(matched, span, step)["made"]).otherwise(F.array().cast(span))


def _without_placeholders(value: Column) -> Column:
    """A candidate with zeros in place of its placeholders, so that positions stay."""
    found = F.regexp_extract_all(value, F.lit(PLACEHOLDER), F.lit(0))
    zeros = lambda gap, placeholder: F.concat(gap, F.repeat(F.lit("0"), F.coalesce(F.length(placeholder), F.lit(0))))
    return F.when(value.rlike(PLACEHOLDER_WORDS), F.array_join(F.zip_with(F.split(value, PLACEHOLDER, -1), found, zeros), "")).otherwise(value)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def _hot_range(value: Column) -> Column:
    """First start and last end of the windows of a candidate whose entropy is over its class's limit."""
    limit = F.lit(None).cast("double")
    for form, bits in reversed(CLASSES):
        limit = F.when(value.rlike(form), F.lit(bits)).otherwise(limit)
    state = F.struct(
        F.array_repeat(F.lit(0), N_CODES).alias("counts"), F.lit(0.0).alias("weight"),
        F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"),
    )
    changed = lambda counts, code, by: F.concat(F.slice(counts, 1, code), F.array(F.get(counts, code) + by), F.slice(counts, code + 2, N_CODES))

    def step(codes: Column, done: Column, at: Column) -> Column:
        old, new = F.get(codes, at - WINDOW), F.get(codes, at)
        without = F.when(old.isNull(), done["counts"]).otherwise(changed(done["counts"], old, -1))
        n_old = F.get(done["counts"], old)
        left = F.when(old.isNull(), 0.0).otherwise(_weight(n_old) - _weight(n_old - 1))

        def entered(counts: Column) -> Column:
            n_new = F.get(counts, new)
            weight = done["weight"] - left + _weight(n_new + 1) - _weight(n_new)
            return F.struct(changed(counts, new, 1).alias("counts"), weight.alias("weight"))

        def judged(now: Column) -> Column:
            hot = (at >= WINDOW - 1) & (math.log2(WINDOW) - now["weight"] / WINDOW > done["limit"])
            return F.struct(
                now["counts"].alias("counts"), now["weight"].alias("weight"),
                F.when(hot, F.coalesce(done["start"], at - WINDOW + 1)).otherwise(done["start"]).alias("start"),
                F.when(hot, at + 1).otherwise(done["end"]).alias("end"), done["limit"].alias("limit"),
            )

        return let(let(without, entered), judged)

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)
    scan = lambda codes: F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), state.withField("limit", limit), lambda done, at: step(codes, done, at))
    return let(codes, scan)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs``: spans ``(start, end, kind)`` of each whole text.

    Positions count code points, the end is exclusive. Spans are ordered by
    start, then by kind in the order of ``KINDS``; those of one kind never
    overlap. A null text has no secrets. An existing column ``secrets`` is
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    value = lambda span: F.regexp_extract(span["value"], ASSIGNMENT, 2)
    assigned = F.filter(_spans(text, "assign"), lambda span: F.length(value(span)) >= MIN_VALUE)
    unlike_words = lambda spans: F.filter(spans, lambda span: ~span["value"].rlike(ALLOWED))
    candidates = unlike_words(F.transform(
        unlike_words(_spans(text, "entropy")), lambda span: span.withField("value", _without_placeholders(span["value"]))
    ))
    ranges = F.transform(candidates, lambda span: F.struct(span.alias("span"), _hot_range(span["value"]).alias("hot")))
    hot = F.transform(
        F.filter(ranges, lambda x: x["hot"]["start"].isNotNull()),
        lambda x: F.struct(
            (x["span"]["start"] + x["hot"]["start"]).alias("start"), x["span"]["order"].alias("order"),
            (x["span"]["start"] + x["hot"]["end"]).alias("end"), x["span"]["kind"].alias("kind"), x["span"]["value"].alias("value"),
        ),
    )
    every = F.array_sort(F.concat(assigned, _spans(text, "access"), _spans(text, "hex"), hot))
    return docs.withColumn("secrets", F.transform(every, lambda x: F.struct(x["start"], x["end"], x["kind"])))


def redact(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping ones by a single mark.

    The columns stay as they are, and so does a null text.
    """
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    clean = replace_spans(F.col("text"), F.col("secrets"), lambda span: F.lit(mark))
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
