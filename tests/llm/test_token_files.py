"""Token files against the tokenizer itself. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellspark.llm.token_files import decode, encode, read_token_files, tokenized, write_token_files
from wellspark.sources.storage import new_run_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_coding_round_trip():
    r = np.random.default_rng(1)
    for n in range(40):
        ranks = (r.integers(0, 1 << 32, n) >> (8 * r.integers(0, 4, n))).astype(np.uint32)
        control, data = encode(ranks)
        assert len(control) == -(-n // 4) and decode(control, data, n).tolist() == ranks.tolist()


@pytest.mark.parametrize("block", [1 << 18, 5])
def test_files_hold_every_id_in_order(spark, block):
    r = random.Random(block)
    said = ["The rig's", "it's", "ΟΔΟΣ\u00a0x", "e\u0301 \u0301a", "<|endoftext|>", "a<|startoftext|>b", "L'été, ÀÿSS.", "x..", "12 \t\r\n", "\v\f", "東京\u3000タワー", "É𝄞!?", "𝄞"]
    rows = [(i, " ".join(r.choices(said, k=r.randint(0, 9)))) for i in r.sample(range(-50, 400), 300)]
    rows += [(None, "no id"), (500, None), (501, ""), (501, "twice"), (501, "twice"), (502, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit(1), "start": F.lit("a")})
    path = new_run_dir(spark, "token-files-test")
    write_token_files(tokenized(docs.repartition(5), WORDS, 1, "<u2"), path, "<u2", block)
    got = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    names = [row.doc_id for row in got]
    assert names == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    tokenizer = Tokenizer.from_file(WORDS)
    expected = sorted((repr(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    assert sorted((repr(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in got) == expected
    assert [row.start for row in got] == [0, *np.cumsum([len(row.ids) // 4 for row in got])[:-1].tolist()]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = new_run_dir(spark, "token-files-test")
    write_token_files(tokenized(docs, WORDS, 1), path)
    assert read_token_files(spark, path).collect() == []
