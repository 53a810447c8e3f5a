"""Corpus operators against brute force, exact round trips and odd rows.

All texts, keys and personal data here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wellspark.llm import decontamination, language_id, ngram_scores, repeated_strings
from wellspark.llm.chat_format import format_conversations, read_turns, unescape
from wellspark.llm.decontamination import find_questions
from wellspark.llm.packing import Limits, Packer
from wellspark.llm.personal_data import find_personal_data, sanitize
from wellspark.llm.quality import quality_verdicts
from wellspark.llm.secret_scan import find_secrets, redact
from wellspark.llm.simhash import fingerprint, near_duplicates
from wellspark.llm.suffix_array import suffix_array

ODD = [(1, None), (1, None), (2, ""), (3, " \n\t"), (4, "é𝄞 ok"), (4, "é𝄞 ok"), (4, "other"), (None, "no id"), (5, "word " * 30_000)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like those the operators add."""
    extra = {c: F.lit(None).cast("string") for c in ("lang", "source", "row", "spans", "secrets", "start", "group", "anchor")}
    return _docs(spark, ODD).withColumns(extra)


OPERATORS = {
    "repeats": repeated_strings.remove_repeats,
    "scores": ngram_scores.predictability,
    "quality": quality_verdicts,
    "near copies": near_duplicates,
    "secrets": find_secrets,
    "redacted": redact,
    "personal data": find_personal_data,
    "sanitized": sanitize,
    "languages": lambda docs: language_id.predict(docs, language_id.train(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    assert len(OPERATORS[name](_odd(spark)).collect()) == len(ODD)
    assert OPERATORS[name](_odd(spark).limit(0)).collect() == []


def test_suffix_array_equals_sorting():
    r = random.Random(1)
    for _ in range(500):
        text = bytes(r.choices(b"abcd"[: r.randint(1, 4)], k=r.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def _without_repeats(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        kept[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    return kept


@pytest.mark.parametrize("sorted_passages", [1000, 2])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, sorted_passages):
    monkeypatch.setattr(repeated_strings, "SORTED_PASSAGES", sorted_passages)
    r = random.Random(sorted_passages)
    parts = ["".join(r.choices("abcdé ", k=r.choice((30, 80, 150, 400)))) for _ in range(12)] + ["ab" * 100, "x" * 300]
    rows = [(i, "".join(r.choices(parts, k=r.randint(0, 5))) + "".join(r.choices("abc", k=r.randint(0, 60)))) for i in range(120)]
    got = {x.doc_id: bytes(x.kept) for x in repeated_strings.remove_repeats(_docs(spark, rows)).collect()}
    assert got == _without_repeats(rows)


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_scores_leave_out_the_document_itself(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", block)
    monkeypatch.setattr(ngram_scores, "BUCKET_BYTES", block)
    r = random.Random(3)
    rows = [(i, " ".join(r.choices("the a Cat dog runs sleeps far".split(), k=r.randint(0, 12)))) for i in range(60)]
    docs = {i: t.lower().split() for i, t in rows}
    one = Counter(w for d in docs.values() for w in d)
    two = Counter(p for d in docs.values() for p in zip(d, d[1:]))
    for row in ngram_scores.predictability(_docs(spark, rows)).collect():
        words = docs[row.doc_id]
        own, pairs, total = Counter(words), Counter(zip(words, words[1:])), 0.0
        for before, word in zip([None, *words], words):
            together = two[before, word] - pairs[before, word]
            alone = max(one[word] - own[word], 1) / one.total()
            total += math.log(together / (one[before] - own[before]) if together else alone * (0.4 if before else 1))
        assert row.n_words == len(words)
        assert row.score is None if not words else math.isclose(row.score, total / len(words), abs_tol=1e-9)


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(4)
    base = [" ".join(r.choices("oil gas well rate month plan".split(), k=200)) for _ in range(6)]
    rows = [(i, r.choice(base) + r.choice(("", " oil", " gas well", " new"))) for i in range(80)] + [(100, None), (101, "  ")]
    prints = {i: fingerprint((t or "").encode()) for i, t in rows}
    expected = {i: i for i in prints}
    for _ in prints:
        expected = {i: min(expected[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {x.doc_id: x.component_id for x in near_duplicates(_docs(spark, rows)).collect()} == expected
    assert prints[100] == 0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and house with water", "de": "der und das haus mit wasser"}
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(words[lang].split(), k=15)), lang) for i in range(100) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 50"))
    told = docs.where("doc_id >= 50").withColumn("doc_id", F.col("doc_id") * 2 + (F.col("lang") == "de").cast("int"))
    got = language_id.predict(told, model).collect()
    assert all(x.lang_pred == ("de" if x.doc_id % 2 else "en") for x in got)
    assert [tuple(x)[1:] for x in language_id.predict(_docs(spark, [(1, "12 !"), (2, None)]), model).collect()] == [("und", 0.0)] * 2


def test_chat_formatting_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|assistant|>\n", "<\\|", "", None, "[\\\\INST] é𝄞"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % len(said)]) for c in range(20) for t in range(c % 5 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = defaultdict(list)
    for c, _, role, text in rows:
        expected[c].append((role.encode(), (text or "").encode()))
    for row in format_conversations(turns).collect():
        data = row.text.encode()
        assert read_turns(data) == expected[row.conv_id]
        learned = [unescape(data[s.start : s.end]) for s in row.loss]
        assert learned == [text for role, text in expected[row.conv_id] if role == b"assistant"]


@pytest.mark.parametrize("limits", [Limits(64, 5, 64), Limits(64, 3, 20), Limits(64, 1, 64)])
def test_packing_keeps_every_token_within_all_limits(limits):
    r = random.Random(6)
    sizes = [r.choice((1, 5, 30, 64, 200)) for _ in range(200)]
    prompts = [r.randint(0, n) for n in sizes]
    packer, covered, sequences = Packer(limits), defaultdict(list), defaultdict(list)
    for i, start, length, sequence, offset in packer.pack(sizes, prompts):
        covered[i].append((start, length))
        sequences[sequence].append((offset, length, length - min(max(prompts[i] - start, 0), length)))
    for i, size in enumerate(sizes):
        at = 0
        for start, length in sorted(covered[i]):
            assert start == at
            at += length
        assert at == size
    for pieces in sequences.values():
        assert sum(p[1] for p in pieces) <= limits.tokens
        assert len(pieces) <= limits.segments
        assert sum(p[2] for p in pieces) <= limits.loss_tokens


def test_secrets_and_their_redaction(spark):
    key = "q7Zp2LxV9mTr4KdW8sYb3NcF"
    text = f"é password = hunter22, id AKIA{'A1' * 8} sum {'0a' * 12} key {key} and a-long-name-of-words-only"
    row = find_secrets(_docs(spark, [(1, text)])).first()
    found = {(s.kind, text[s.start : s.end]) for s in row.secrets}
    assert {("assign", "password = hunter22"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12), ("entropy", key)} <= found
    clean = redact(_docs(spark, [(1, text)])).first().text
    assert key not in clean and "hunter22" not in clean and clean.endswith("a-long-name-of-words-only")


def test_quality_counts_and_outliers(spark):
    r = random.Random(7)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(500)]
    rows = [(i, " ".join(r.choices(vocabulary, k=120)), "en", "web") for i in range(200)]
    rows += [(900, " ".join(w + "#$%&|" for w in rows[0][1].split()), "en", "web"), (901, "short text", "en", "web")]
    rows += [(902, "one two three four five six seven eight nine ten\n" * 8, "en", "web")]
    got = {x.doc_id: x for x in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, x in got.items() if not x.kept} == {900, 901, 902}
    assert (got[900].n_symbols, got[902].n_dup_lines, got[902].n_repeat_words, got[901].word_chars) == (600, 7, 80, 9)


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    r = random.Random(6)
    words = "well rate month pump valve Tom Ann 12 7 kg pressure tank line crew report".split()
    asked = [(i, " ".join(r.choices(words, k=r.randint(4, 16)))) for i in range(12)]
    rows = [(i, " ".join([*r.choices(words, k=20), r.choice(asked)[1], *r.choices(words, k=20)])) for i in range(40)]
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    expected = sorted(map(tuple, find_questions(_docs(spark, rows), benchmark).collect()))
    monkeypatch.setattr(decontamination, "WINDOWS_SENT", 20)
    assert sorted(map(tuple, find_questions(_docs(spark, rows), benchmark).collect())) == expected
    assert len({row[0] for row in expected}) == 40
    assert find_questions(_docs(spark, rows), benchmark.limit(0)).collect() == []


def test_questions_with_other_names_and_numbers(spark):
    question = "A farmer named Tom has 12 apples and gives 5 apples to his neighbour before walking home with the rest of them"
    benchmark = spark.createDataFrame([("q1", question), ("q2", None), ("q3", "too short")], "item_id string, text string")
    changed = question.replace("Tom", "Ann").replace("12", "40")
    docs = [(1, "Intro. " + question), (2, changed + " End."), (3, "A farmer has apples and walks home"), (4, None)]
    got = {x.doc_id: x.changed for x in find_questions(_docs(spark, docs), benchmark).collect()}
    assert got == {1: False, 2: True}


def test_personal_data_and_revealing_terms(spark):
    people = "zander quillfeather ottoline bramwick".split()
    filler = "plum fig pear apple grape melon cherry lemon".split()
    rows = [(i, f"note {filler[i % 8]} {people[i % 4]} wrote from {people[i % 4]}@mail.example about {filler[i // 4]}") for i in range(32)]
    rows.append((50, "call +44 (20) 7946 0958, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256"))
    found = {x.doc_id: x.spans for x in find_personal_data(_docs(spark, rows)).collect()}
    assert [s.kind for s in found[50]] == ["phone", "card", "ip"]
    for i, text in rows[:32]:
        terms = {text[s.start : s.end] for s in found[i] if s.kind == "term"}
        assert terms == {people[i % 4]}
    clean = {x.doc_id: x.text for x in sanitize(_docs(spark, rows)).collect()}
    assert not any(re.search("|".join(people), text) for text in clean.values())
    assert hashlib.sha256(clean[50].encode()).digest() and "4111" not in clean[50]


def test_revealing_names_far_from_the_address_and_without_it(spark):
    r = random.Random(5)
    filler = lambda n: " ".join("".join(r.choices("abcdefgh", k=4)) for _ in range(n))
    rows = [(i, f"{filler(9)} zq.{i % 4}@mail.example {filler(60)} {'Zander Ottoline Bramwick Quill'.split()[i % 4]} {filler(9)}") for i in range(24)]
    rows += [(50, "Yesterday Zander left."), (51, "Nobody left.")] + [(100 + i, filler(40)) for i in range(100)]
    clean = {x.doc_id: x.text for x in sanitize(_docs(spark, rows)).collect()}
    assert clean[50] == "Yesterday <term> left." and clean[51] == "Nobody left."
    assert not any(re.search("Zander|Ottoline|Bramwick|Quill", text) for text in clean.values())


def _questions_found(spark, questions, docs):
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(x.doc_id, x.item_id): x.changed for x in find_questions(_docs(spark, docs), benchmark).collect()}


def test_copies_with_one_inconsistent_name(spark):
    question = "Every morning Tom walks to the old mill by the river and counts the ducks on the water before Tom goes back"
    short = "The boy saw The dog and ran off with 7 bones"
    docs = [(1, question.replace("Tom goes", "Ann goes")), (2, short.replace("saw The", "saw the").replace("7", "9")), (3, short.replace("The dog", "Her dog"))]
    assert _questions_found(spark, [question, short], docs) == {(1, 0): True}


def test_questions_without_ordinary_words_and_short_ones(spark):
    questions = [
        "WHAT IS THE TALLEST TOWER IN THE OLD TOWN OF PRAGUE TODAY", "2 4 8 16 32 64 128", "水的沸点是多少？", "Who was Ovid?", "?",
        "Alice Bob Carol Dave Erin Frank Grace Heidi sat beside Ivan Judy Mallory",
    ]
    docs = [(i, f"so: {question} and more") for i, question in enumerate(questions)] + [(9, "3 4 8 16 32 64 128. Who was Homer?")]
    assert _questions_found(spark, questions, docs) == {(i, i): False for i in (0, 1, 2, 3, 5)}


def test_questions_with_longer_and_shorter_names(spark):
    question = "Last week Tom went from Paris to the coast with 3 friends and Tom paid for New York Pizza"
    other = question.replace("Tom", "Mary Ann").replace("Paris", "New York").replace("New York Pizza", "Bread")
    mixed = other.replace("and Mary Ann", "and Peter")
    docs = [(1, f"Intro. {question}. End"), (2, f"Intro. {other}. End"), (3, mixed)]
    assert _questions_found(spark, [question], docs) == {(1, 0): False, (2, 0): True}
    benchmark = spark.createDataFrame([("q", question)], "item_id string, text string")
    assert [(x.doc_id, x.start_word) for x in find_questions(_docs(spark, docs), benchmark).orderBy("doc_id").collect()] == [(1, 1), (2, 1)]


@pytest.mark.parametrize("copies", [False, True])
def test_quality_of_a_source_with_a_third_of_junk(spark, copies):
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(500)]
    page = lambda: " ".join(r.choices(vocabulary, k=120))
    junk = [" ".join(w + "#$%&|"[: r.randint(2, 5)] for w in page().split()) for _ in range(100)]
    rows = [(i, page(), "en", "web") for i in range(200)] + [(1000 + i, junk[0 if copies else i], "en", "web") for i in range(100)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {x.doc_id for x in got if x.kept} == set(range(200))


def test_secrets_beside_placeholders(spark):
    """The keys are made up for the test."""
    r = random.Random(2)
    key = "q7Zp2LxV9mTr4KdW8sYb3NcF"
    run = lambda n: "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwyz0123456789+/", k=n))
    long = f"{run(400)}xXxX{run(400)}"
    texts = [f"set sample_key={key} here", f"see example/{key} here", f"got {long} here"]
    harmless = ["use abcdefghijklmnopqrstuvwxyz0123456789 here", "use EXAMPLE7Zp2LxV9mTr4KdW8sYb3 here", "use sample1/some-words-and-names here"]
    clean = {x.doc_id: x.text for x in redact(_docs(spark, list(enumerate(texts + harmless)))).collect()}
    assert key not in clean[0] + clean[1] and clean[0].endswith("<secret> here") and clean[1].endswith("<secret> here")
    assert clean[2] == "got <secret> here"
    assert [clean[i] for i in (3, 4, 5)] == harmless
