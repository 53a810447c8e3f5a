"""Documents that contain benchmark questions, also with other names and numbers.

Numbers, names and units are slots of a template; all other words must match.
Every window of a question is looked for at its longest ordinary word: the
corpus's words are joined to these anchor words, and only around a hit is the
document's own window made into a template and compared (a window with the same
words in any case always matches). Windows without an ordinary word, and short
questions as a whole, are looked for at their longest word and must match word
for word. Windows that agree on where the question starts count together. If too few of them match word for
word, each slot value of the question must stand for one value throughout the
document's copy. All of this is done twice: word by word, and with each run of names as one
word, so that a name may be replaced by a longer or shorter one. All of it is
column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.sources.storage import checkpointed

WINDOW = 8
#: Windows of a question that must be found, or all of them if it has fewer: 13 words in a row.
MIN_WINDOWS = 6
#: Questions with fewer words must match word for word.
MIN_WORDS = 5
UNITS = (
    "mm cm km kg mg ml lb lbs oz ft mph kmh kwh mcf bbl usd eur gbp inch inches foot feet yard yards mile miles metre metres"
    " meter meters kilometre kilometres kilometer kilometers gram grams kilogram kilograms pound pounds ounce ounces litre"
    " litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years"
    " cent cents dollar dollars euro euros percent degrees"
).split()
#: About so many windows (some 300 bytes each) are sent to every task at once; a larger
#: benchmark takes more passes over the documents, whose words are never shuffled.
WINDOWS_SENT = 200_000

_FORMS = (
    (r"(?<![^ ])\p{N}[^ ]*", "<number>"),
    (rf"(?<![^ ])(?i:{'|'.join(UNITS)})(?![^ ])", "<unit>"),
    (r"(?<![^ ])\p{Lu}[^ ]*", "<name>"),
)


def words(text: Column) -> Column:
    """Runs of letters, marks and digits; a number keeps its digits together."""
    numbers = F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", "")
    return F.split(F.trim(F.regexp_replace(numbers, r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def joined_names(words: Column) -> Column:
    """The words with each run of names made one word, joined by ``_``."""
    return F.split(F.regexp_replace(F.array_join(words, " "), r"(?<![^ ])(\p{Lu}[^ ]*) (?=\p{Lu})", "$1_"), " ")


def _both_ways(texts: DataFrame) -> DataFrame:
    """Each row with its words as they are, and with runs of names as one word (``runs``)."""
    single = F.struct(F.lit(False).alias("runs"), F.col("words").alias("words"))
    joined = F.struct(F.lit(True).alias("runs"), joined_names(F.col("words")).alias("words"))
    return texts.withColumn("way", F.explode(F.array(single, joined))).select(texts.columns[0], "way.*")


def template(window: Column) -> Column:
    """A window's words in lower case, with placeholders for its numbers, units and names."""
    joined = F.array_join(window, " ")
    for form, placeholder in _FORMS:
        joined = F.regexp_replace(joined, form, placeholder)
    return F.lower(joined)


def question_windows(benchmark: DataFrame) -> DataFrame:
    """One row per window of each question: its place, words, template and the two words it is looked for at.

    The template is null where only the same words match.
    """
    items = _both_ways(benchmark.select("item_id", words(F.coalesce("text", F.lit(""))).alias("words")).where(F.col("words")[0] != ""))
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    windows = items.select(
        "item_id", "runs", F.least(last + 1, F.lit(MIN_WINDOWS)).alias("needed"), F.explode(F.sequence(F.lit(0), last)).alias("place"), "words",
        (F.size("words") - 1).alias("last"), F.size(F.split(F.col("words")[0], "_")).alias("lead"),
    ).withColumn("words", F.slice("words", F.col("place") + 1, WINDOW))
    every = F.transform("words", lambda word, at: F.struct(F.length(word).alias("length"), at.alias("at"), word.alias("word")))
    ordinary = F.filter(every, lambda x: ~template(F.array(x["word"])).startswith("<"))
    slotted = (F.size("words") >= MIN_WORDS) & (F.size("ordinary") > 0)
    return (
        windows.withColumn("ordinary", ordinary)
        .withColumns({
            "template": F.when(slotted, template(F.col("words"))),
            "anchors": F.sort_array(F.when(slotted, F.col("ordinary")).otherwise(every), asc=False),
        })
        .where(~F.col("runs") | F.col("template").isNotNull())
        .select(
            "item_id", "runs", "needed", "place", "last", "lead", F.col("words").alias("question"), "template",
            F.lower(F.array_join("words", " ")).alias("literal"),
            F.col("anchors")[0]["at"].alias("anchor_at"), F.lower(F.col("anchors")[0]["word"]).alias("anchor"),
            F.get("anchors", F.lit(1))["at"].alias("second_at"), F.lower(F.get("anchors", F.lit(1))["word"]).alias("second"),
        )
    )


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start_word, n_windows, changed)`` per question found in a document.

    ``start_word`` is where the question's first word stands or would stand,
    ``n_windows`` how many of its windows were found from there, and ``changed``
    whether a number, name or unit differs from the question's. Null texts hold
    nothing, and questions without a word are in no document. Rows that share a
    doc_id count as one document.
    """
    questions = checkpointed(question_windows(benchmark))
    n_shares = questions.count() // WINDOWS_SENT + 1
    spoken = _both_ways(docs.select(F.col("doc_id").alias("doc_id"), words(F.col("text")).alias("words"))).select(
        "doc_id", F.col("runs").alias("joined"), "words", F.posexplode("words").alias("at", "word")
    )
    first = F.col("at") - F.col("anchor_at")
    window = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size("question"))
    second = F.col("second").isNull() | (F.lower(F.get("words", first + F.col("second_at"))) == F.col("second"))
    literal = F.lower(F.array_join(window, " ")) == F.col("literal")
    alike = literal | F.coalesce(template(window) == F.col("template"), F.lit(False))
    start = first - F.col("place")
    # Words up to the end of the one that the question starts with; the names before it may have been joined to it.
    passed = F.when(F.col("runs") & (start >= 0), F.size(F.split(F.array_join(F.slice("words", 1, F.greatest(start, F.lit(0)) + 1), "_"), "_")))
    share = F.pmod(F.xxhash64("item_id", "runs", "place"), F.lit(n_shares))
    at_anchor = (F.lower("word") == F.col("anchor")) & (F.col("joined") == F.col("runs"))

    def found_in(sent: DataFrame) -> DataFrame:
        return spoken.join(F.broadcast(sent), at_anchor).where((first >= 0) & second & alike).select(
            "doc_id", "item_id", "runs", "needed", "place", "last", (F.coalesce(passed, start + 1) - F.col("lead")).alias("start_word"),
            "question", window.alias("found"), literal.alias("literal"),
        )

    hits = reduce(DataFrame.union, [found_in(questions.where(share == i)) for i in range(n_shares)])
    hits = checkpointed(hits)
    found = ["doc_id", "item_id", "start_word", "runs"]
    places = hits.groupBy(*found, "place").agg(F.max("literal").alias("literal"), F.first("needed").alias("needed"))
    counts = places.groupBy(*found).agg(
        F.count("*").alias("n_windows"), F.count_if("literal").alias("n_literal"), F.first("needed").alias("needed")
    )
    pairs = hits.select(*found, "place", "last", F.posexplode(F.arrays_zip("question", "found")).alias("at", "pair")).where(
        template(F.array("pair.question")).startswith("<")
    )
    slot, value, at = F.lower("pair.question"), F.lower("pair.found"), F.col("place") + F.col("at")
    # Names around the copy may have been joined to its first and last word.
    outer = F.col("runs") & value.contains("_")
    before = outer & (at == 0) & value.endswith(F.concat(F.lit("_"), slot))
    after = outer & (at == F.col("last")) & value.startswith(F.concat(slot, F.lit("_")))
    values = pairs.select(
        *found, slot.alias("slot"), F.when(before | after, slot).otherwise(value).alias("value"),
        (outer & at.isin(F.lit(0), F.col("last")) & ~before & ~after).alias("unsure"),
    )
    sure = F.when(~F.col("unsure"), F.col("value"))
    slots = (
        values.groupBy(*found, "slot")
        .agg(F.min(sure).alias("low"), F.max(sure).alias("high"), F.max(F.col("value") != F.col("slot")).alias("changed"))
        .groupBy(*found)
        .agg(F.max(F.col("low") != F.col("high")).alias("mixed"), F.max("changed").alias("changed"))
    )
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in found]
    accepted = (
        counts.alias("a").where("n_windows >= needed").join(slots.alias("b"), same, "left")
        .where((F.col("n_literal") >= F.col("needed")) | ~F.coalesce("mixed", F.lit(False)))
        .select(*[f"a.{c}" for c in found], F.struct("n_windows", F.coalesce("changed", F.lit(False)).alias("changed")).alias("find"))
    )
    return accepted.groupBy(*found[:3]).agg(F.min_by("find", "runs").alias("find")).select(*found[:3], "find.*")
