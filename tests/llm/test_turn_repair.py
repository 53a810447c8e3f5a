"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from wellspark.llm import turn_repair
from wellspark.llm.turn_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, apply_edits, cheapest_edits, faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def _exhaustive(turns):
    """The first complete repair when partial ones are taken by cost, then alphabetically."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        pairs = roles.removeprefix("s")
        if not (pairs + "a" * (len(pairs) % 2)) == "ua" * ((len(pairs) + 1) // 2):
            continue
        if at == len(turns) and pairs == "ua" * (len(pairs) // 2) and roles != "s":
            return cost, edits
        for role in "ua":
            heapq.heappush(waiting, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, roles))
            if fault in (SOUND, TRUNCATED):
                cut_off = 5 * (fault == TRUNCATED)
                heapq.heappush(waiting, (cost + cut_off, edits + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 1 + cut_off, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("stretch", [64, 2])
def test_edits_equal_an_exhaustive_search(monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    r = random.Random(stretch)
    for _ in range(400):
        turns = [(r.choice(["s", "u", "a", "u", "a", "t", ""]), r.choice([SOUND, SOUND, SOUND, TRUNCATED, BLANK])) for _ in range(r.randint(0, 6))]
        assert cheapest_edits(turns) == _exhaustive(turns), turns


def test_long_conversations_cost_the_same_in_any_stretches(monkeypatch):
    r = random.Random(5)
    turns = [(r.choice("sua"), r.choice([SOUND, SOUND, SOUND, TRUNCATED, DUPLICATE])) for _ in range(3000)]
    found = cheapest_edits(turns)
    monkeypatch.setattr(turn_repair, "STRETCH", 17)
    assert cheapest_edits(turns) == found


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?\n"), (1, 4, "assistant", "Yes?\n"), (1, 5, "user", " \t"),
        (2, None, "user", "Well!"), (3, 7, None, None), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
    ]
    got = {x.conv_id: x for x in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 0, 1, 4, "KKDD")
    assert [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "Yes?\n")]
    assert (got[2].cost, got[2].audit, got[2].gaps) == (2, "D", 0)
    assert (got[3].blank, got[3].audit, got[3].turns) == (1, "D", [])
    assert got[None].audit == "KK"


def test_repaired_turns_are_legal():
    said = [("assistant", "No."), ("system", "Be kind."), ("user", "So."), ("user", "And?"), ("assistant", "Then.")]
    cost, edits = cheapest_edits([(role[0], fault) for (role, _), fault in zip(said, faults(said))])
    roles = "".join(role[0] for role, _ in apply_edits(said, edits))
    assert cost == 4 and roles == "sua"


def test_odd_conversations(spark):
    """Empty tables, clashing column names, repeated rows and a very long text."""
    rows = [(1, 1, "user", "x" * 1_000_000 + "."), (1, 1, "user", "x" * 1_000_000 + "."), (1, 2, "assistant", "ok.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"turns": F.lit(1), "audit": F.lit("a"), "cost": F.lit(None).cast("int")})
    (row,) = repair_conversations(turns).collect()
    assert (row.audit, row.duplicate) == ("KDK", 1)
    assert repair_conversations(turns.limit(0)).collect() == []
