"""The secret scan against a plain one, also on texts with very many or very long candidates. All keys are made up for the tests."""

import math
import random
import re
import time
from collections import Counter

from wellspark.llm.secret_scan import ALLOWED, ASSIGNMENT, CLASSES, PATTERNS, PLACEHOLDER, PLACEHOLDER_WORDS, WINDOW, find_secrets, redact

KEYS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _hot_range(value):
    """First start and last end of the windows over the limit, each counted anew."""
    limit = next(bits for form, bits in CLASSES if re.search(form, value))
    hot = []
    for at in range(len(value) - WINDOW + 1):
        counts = Counter(value[at : at + WINDOW]).values()
        if math.log2(WINDOW) - sum(n * math.log2(n) for n in counts) / WINDOW > limit:
            hot.append(at)
    return (hot[0], hot[-1] + WINDOW) if hot else None


def _plain_scan(text):
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 6]
    found += [(m.start(), order, m.end(), kind) for order, kind in ((1, "access"), (2, "hex")) for m in re.finditer(PATTERNS[kind], text)]
    for m in re.finditer(PATTERNS["entropy"], text):
        value = m[0]
        if re.search(ALLOWED, value):
            continue
        if re.search(PLACEHOLDER_WORDS, value):
            value = re.sub(PLACEHOLDER, lambda p: "0" * len(p[0]), value)
        if not re.search(ALLOWED, value) and (hot := _hot_range(value)):
            found.append((m.start() + hot[0], 3, m.start() + hot[1], "entropy"))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _redacted(text, spans):
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_spans_equal_a_plain_scan(spark):
    r = random.Random(8)
    run = lambda letters, n: "".join(r.choices(letters, k=n))
    made = [
        lambda: f"password = '{run(KEYS, r.randint(3, 12))}'", lambda: f"AKIA{run(KEYS[:26], 16)}", lambda: run("0123456789abcdef", r.randint(20, 50)),
        lambda: run(KEYS, r.randint(15, 70)), lambda: f"/example/{run(KEYS, 30)}", lambda: "sample_key=" + run(KEYS, 24), lambda: run("ab1", 40), lambda: "é𝄞 the well",
        lambda: "a/b-c_d" * 5, lambda: run("0123456789", 30),
    ]
    rows = [(i, r.choice((" ", "\n", "", "é")).join(r.choice(made)() for _ in range(r.randint(0, 9)))) for i in range(150)]
    rows.append((150, "token=abcdefg1 " * 700))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {i: _plain_scan(text) for i, text in rows}
    assert {x.doc_id: [tuple(s) for s in x.secrets] for x in find_secrets(docs).collect()} == expected
    assert {x.doc_id: x.text for x in redact(docs).collect()} == {i: _redacted(text, expected[i]) for i, text in rows}


def test_time_grows_with_the_text(spark):
    r = random.Random(9)
    texts = ["".join(r.choices(KEYS, k=1_000_000)), "".join(f"token={i:07d} " for i in range(100_000)), "ab/cd" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    start = time.monotonic()
    found = {x.doc_id: x.secrets for x in find_secrets(docs).collect()}
    assert [len(found[i]) for i in range(3)] == [1, 100_000, 0]
    assert found[1][-1].start == len(texts[1]) - 14
    assert {x.doc_id: len(x.text) for x in redact(docs).collect()} == {0: 8 + len(texts[0]) - (found[0][0].end - found[0][0].start), 1: 900_000, 2: 1_000_000}
    assert time.monotonic() - start < 240
