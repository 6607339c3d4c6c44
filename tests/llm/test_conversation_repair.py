"""The turns in these tests are made up."""

import heapq
import itertools
import random

import pytest

from panelforge.llm.conversation_repair import audit_conversations, cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, audit string"


def plain_best(turns):
    """Cost and audit by plain uniform-cost search, ordered by cost, then by the edits' initials."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        turn = turns[at : at + 1]
        follower = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", at, follower))
        if not turn:
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
        if turn == "-":
            continue
        stays = 5 if turn in "SUA?" else 0
        role = turn.lower()
        if role == follower or (role == "s" and last == ""):
            heapq.heappush(heap, (cost + stays, audit + "K", at + 1, role))
        heapq.heappush(heap, (cost + stays + 1, audit + "R", at + 1, follower))


@pytest.mark.parametrize("length", range(4))
def test_every_short_conversation(length):
    for turns in map("".join, itertools.product("suaUA.-", repeat=length)):
        assert cheapest_edits(turns) == plain_best(turns), turns


def test_conversations_over_several_stretches(monkeypatch):
    monkeypatch.setattr("panelforge.llm.conversation_repair.STRETCH", 3)
    draw = random.Random(5)
    for _ in range(300):
        turns = "".join(draw.choices("suaSUA?.-", [1, 9, 9, 1, 2, 2, 1, 1, 3], k=draw.randint(5, 12)))
        cheapest_edits.cache_clear()
        assert cheapest_edits(turns) == plain_best(turns), turns
    cheapest_edits.cache_clear()


def test_a_very_long_conversation():
    draw = random.Random(6)
    turns = "".join("-" if draw.random() < 0.1 else "ua"[i % 2] for i in range(50_000))
    cost, audit = cheapest_edits(turns)
    assert sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit) == cost
    assert sum(e != "I" for e in audit) == len(turns)


def test_tables(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 3, "assistant", "Hello.\n "),
        (2, 0, "user", "One?"),
        (2, 0, "user", "One?"),
        (2, 1, "user", "Two."),
        (2, 5, None, None),
        (3, None, "user", ""),
        (None, 1, "user", "Is it?"),
        (None, 2, "tool", "It is"),
        (4, 7, "assistant", "x" * 300_000 + "."),
        (4, 8, "user", "Why?"),
        (4, 9, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "?", "?") for r in rows], SCHEMA)
    audits = audit_conversations(turns)
    assert {r[0]: tuple(r[1:]) for r in audits.collect()} == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 3, 5, "KDRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 2, "DKK"),
    }
    left = repaired_conversations(turns, audits).collect()
    assert sorted((r.conv_id, r.place, r.role, r.text) for r in left) == [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", "Hello.\n "),
        (2, 0, "user", "One?"),
        (2, 1, "assistant", "Two."),
        (4, 0, "user", "Why?"),
        (4, 1, "assistant", "So."),
    ]


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(turns)
    assert audits.collect() == repaired_conversations(turns, audits).collect() == []
