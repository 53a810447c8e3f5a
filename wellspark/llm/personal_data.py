"""Personal data in texts, and the terms around it that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. A word
in the same document as such an entity may reveal it even when the entity itself
is masked. How much it reveals is measured over the whole corpus: the pointwise
mutual information of word and entity, as a share of the information the entity
carries. A word that occurs only in documents with one entity reveals all of it,
a common word next to nothing. A revealing word is marked wherever it occurs,
also in documents without the entity.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.spans import replace_spans
from wellspark.llm.text_columns import map_batches
from wellspark.sources.storage import checkpointed

#: In the order that spans with equal starts are listed in.
KINDS = ("email", "ip", "card", "phone", "term")

#: Characters on either side that make up the surroundings of an entity or word.
REACH = 80
#: Different surroundings in which word and entity must meet, so copies of one text prove nothing.
MIN_CONTEXTS = 3
#: Share of an entity's information from which a word is treated like the entity.
MAX_DISCLOSURE = 0.8
#: Entities or words up to this number (about 100 bytes each) are sent to every task to limit what is read.
BROADCAST_TERMS = 500_000
#: Rows that a task hands over at a time.
ROWS = 50_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address starts as far before its @ as letters allow, but after the previous one."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = len(before.rstrip(_LOCAL)) + last
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at
        at = text.find("@", max(last, at + 1))


def entities(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the personal data in a text, by start and then by kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups())]
        for form, kind, low, high in ((_CARD, "card", 14, 19), (_PHONE, "phone", 10, 15)):
            for match in form.finditer(text):
                digits = _NOT_DIGIT.sub("", match[0])
                if low <= len(digits) <= high and (kind == "phone" or _luhn(digits)):
                    found.append((*match.span(), kind))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _number(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _entity(text: str, start: int, end: int, kind: str) -> int:
    return _number(f"{kind}:{text[start:end].lower()}")


def spoken_words(text: str, found: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """``(start, end, word)`` of the words outside all entities, in lower case."""
    at = covered = 0
    for word in _WORD.finditer(text):
        while at < len(found) and found[at][0] < word.end():
            covered = max(covered, found[at][1])
            at += 1
        if covered <= word.start():
            yield word.start(), word.end(), word[0].lower()


def meetings(text: str, wanted: frozenset[int] | None) -> Iterator[tuple[int, str, int, int]]:
    """``(entity, term, context, documents)`` for each wanted entity and each word of a text.

    The context is a digest of what surrounds the entity or, for a word further
    away, the word. A word near several places of the entity has a row for each;
    only the first of a word's rows counts the document.
    """
    found = entities(text)
    places = defaultdict(list)
    for start, end, kind in found:
        entity = _entity(text, start, end, kind)
        if wanted is None or entity in wanted:
            places[entity].append((start, end))
    if not places:
        return
    spoken = list(spoken_words(text, found))
    starts, ends = [a for a, _, _ in spoken], [b for _, b, _ in spoken]
    far = {}
    for start, end, term in spoken:
        if term not in far:
            far[term] = _number(text[max(start - REACH, 0) : end + REACH])
    for entity, spans in places.items():
        near = defaultdict(set)
        for start, end in spans:
            low, high = max(start - REACH, 0), end + REACH
            context = _number(text[low:start] + "\0" + text[end:high])
            for _, _, term in spoken[bisect_right(ends, low) : bisect_left(starts, high)]:
                near[term].add(context)
        for term, context in far.items():
            for number, met in enumerate(near.get(term, (context,))):
                yield entity, term, met, int(number == 0)


def _rows_of(docs: DataFrame, make: Callable[[int, str], Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``make`` gives for each row number and text."""
    types = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, schema.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (pair for b in batches for pair in zip(b["row"].to_pylist(), pc.fill_null(b["text"], "").to_pylist(), strict=True))
        rows = chain.from_iterable(make(row, text) for row, text in texts)
        while part := list(islice(rows, ROWS)):
            columns = zip(*part, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

    return docs.select(F.monotonically_increasing_id().alias("row"), "text").mapInArrow(run, schema)


def _scan(docs: DataFrame) -> DataFrame:
    """Entities and their digests, per row; no text."""

    def make(batch: pa.RecordBatch) -> dict:
        texts = pc.fill_null(batch["text"], "").to_pylist()
        found = [entities(t) for t in texts]
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in found]
        held = [[_entity(t, *span) for span in x] for t, x in zip(texts, found, strict=True)]
        span = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
        return {"row": batch["row"], "doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(span)), "held": pa.array(held, pa.list_(pa.int64()))}

    return map_batches(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), make,
        "row long, doc_id long, spans array<struct<start:long,end:long,kind:string>>, held array<long>",
    )


def _sent(values: DataFrame) -> Broadcast:
    """The values of a one-column table for every task, or None if there are too many."""
    few = values.count() <= BROADCAST_TERMS
    return values.sparkSession.sparkContext.broadcast(frozenset(r[0] for r in values.collect()) if few else None)


def _said(text: str, wanted: frozenset[str] | None) -> Iterator[tuple[int, int, str]]:
    """The wanted words of a text outside its entities."""
    if wanted is None or not wanted.isdisjoint(map(str.lower, _WORD.findall(text))):
        for word in spoken_words(text, entities(text)):
            if wanted is None or word[2] in wanted:
                yield word


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, n_docs)``: how many documents hold each of the terms outside entities."""
    wanted = _sent(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter[str] = Counter()
            for text in pc.fill_null(batch["text"], "").to_pylist():
                held.update({term for _, _, term in _said(text, wanted.value)})
            yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term string, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n_docs")).join(terms, "term", "left_semi")


def _revealing(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """The terms that disclose too much of an entity."""
    held = scanned.select(F.explode("held").alias("entity"), F.lit(0).alias("documents")).unionAll(
        scanned.select(F.explode(F.array_distinct("held")), F.lit(1))
    )
    holders = held.groupBy("entity").agg(F.sum("documents").alias("n_entity"), F.sum(1 - F.col("documents")).alias("places"))
    # A word meets an entity in no more surroundings than the entity has places.
    holders = checkpointed(holders.where(F.col("places") >= MIN_CONTEXTS).drop("places"))
    wanted = _sent(holders.select("entity"))
    met = _rows_of(docs, lambda _, text: meetings(text, wanted.value), "entity long,term string,context long,documents long")
    pairs = met.groupBy("entity", "term", "context").agg(F.sum("documents").alias("documents")).groupBy("entity", "term").agg(
        F.count("*").alias("contexts"), F.sum("documents").alias("together")
    )
    pairs = checkpointed(pairs.where(F.col("contexts") >= MIN_CONTEXTS))
    terms = _documents_with(docs, checkpointed(pairs.select("term").distinct()))
    total = scanned.count()
    information = F.log(F.lit(float(total)) / F.col("n_entity"))
    mutual = F.log(F.lit(float(total)) * F.col("together") / (F.col("n_docs") * F.col("n_entity")))
    disclosing = pairs.join(terms, "term").join(holders, "entity").where(mutual >= MAX_DISCLOSURE * information).where(information > 0)
    return disclosing.select("term").distinct()


def _found(docs: DataFrame) -> DataFrame:
    scanned = checkpointed(_scan(docs))
    revealing = checkpointed(_revealing(docs, scanned))
    wanted = _sent(revealing)
    said = _rows_of(docs, lambda row, text: ((row, *word) for word in _said(text, wanted.value)), "row long,start long,end long,term string")
    if wanted.value is None:
        said = said.join(revealing, "term", "left_semi")
    added = said.groupBy("row").agg(F.collect_list(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms"))
    order = F.array(*map(F.lit, KINDS))
    ranked = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("spans", "terms"), ranked))
    plain = F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return scanned.join(added, "row", "left").select(
        "row", "doc_id", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(plain).alias("spans")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``, a stored table.

    Spans are ``(start, end, kind)`` in code points, the end exclusive, ordered
    by start and then by kind in the order of ``KINDS``. Revealing words have
    the kind ``term`` and are marked wherever they occur. A null text has none.
    """
    return _found(docs).drop("row")


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words generalised to their kind, as in ``<email>``."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    clean = replace_spans(F.col("doc.text"), F.col("spans"), lambda span: F.concat(F.lit("<"), span["kind"], F.lit(">")))
    return rows.join(_found(docs).select("row", "spans"), "row").select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")
