"""Token alignment against a comparison of all pairs of tokens. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wellspark.llm import token_alignment
from wellspark.llm.queries import _group_digests
from wellspark.llm.token_alignment import align_tokens, link_counts, link_sums, read_groups
from wellspark.sources.storage import stored

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _tokens(text):
    """Ids and byte ranges of both tokenizers, read from the tokenizers' own entries."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    signs = {chr(b if b in {*range(33, 127), *range(161, 173), *range(174, 256)} else 0): b for b in range(256)}
    signs |= dict(zip(map(chr, range(256, 324)), (b for b in range(256) if chr(b) not in signs or b == 0)))
    b = SentencePieceProcessor(model_file=FILES[1])
    read_a = [(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    read_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    ranged = []
    for read in (read_a, read_b):
        if b"".join(t for _, t in read) != (" " + text).encode():
            return [], []
        ends = [sum(len(t) for _, t in read[: i + 1]) for i in range(len(read))]
        ranged.append([(i, end - len(t), end) for (i, t), end in zip(read, ends)])
    return ranged


@pytest.mark.parametrize("sent", [1 << 21, 40])
def test_alignment_equals_all_pairs(spark, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "PAIRS_SENT", sent)
    r = random.Random(sent)
    said = ["the well", "x\u00a0 \u00a0y", "x \u00a0 y\n z", " 12.5 Mcf", "\t\n", "é𝄞", "<|endoftext|>", "<s>", "Förderung", "  ", "▁", "東京", "ungen,", "\x00", " "]
    rows = [(i, "".join(r.choices(said, k=r.randint(1, 6)))) for i in range(60)] + [(None, "no id"), (7, "again"), (7, "again"), (90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("a"), "a": F.lit(1)})
    aligned = stored(align_tokens(docs.repartition(3), *FILES))
    sums = link_sums(aligned, stored(link_counts(aligned, *FILES)), *FILES)
    got = sorted((repr((x.doc_id, read_groups(x.a, x.b, x.a_ends, x.b_ends))), x.n_links, x.n_best, x.count_sum) for x in aligned.join(sums, "row").collect())

    links, groups = [], []
    for _, text in rows:
        a, b = _tokens(text) if text else ([], [])
        links.append([(i, j) for i, start, end in a for j, low, high in b if start < high and low < end])
        cuts = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
        within = lambda side, low, high: [i for i, start, end in side if low <= start and end <= high]
        groups.append([(within(a, *cut), within(b, *cut)) for cut in zip(cuts, cuts[1:])])
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(highest.get(j, 0), n)
    expected = [
        (repr((i, cut)), len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found))
        for (i, _), cut, found in zip(rows, groups, links)
    ]
    assert got == sorted(expected)
    digests = _group_digests(aligned.toArrow().combine_chunks().to_batches()[0])
    text = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in cut) for cut in groups]
    assert sorted(digests["groups_sha256"].to_pylist()) == sorted(hashlib.sha256(t.encode()).hexdigest() if t else "" for t in text)
    assert sorted(digests["n_groups"].to_pylist()) == sorted(map(len, groups))
    assert any(not cut for (_, text), cut in zip(rows, groups) if text)


def test_empty_table(spark):
    aligned = stored(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES))
    assert link_sums(aligned, stored(link_counts(aligned, *FILES)), *FILES).collect() == []
