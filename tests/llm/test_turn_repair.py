"""Conversation repair against a search through all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from marketlens.llm import turn_repair

ALLOWED = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def search_all(symbols: str) -> tuple[int, str]:
    """Least cost, then least letters, of all edits that give ``(s?(ua)+)?``."""
    open_, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, place, state = heapq.heappop(open_)
        if place == len(symbols) and state in (0, 3):
            return cost, edits
        if (place, state) in seen:
            continue
        seen.add((place, state))
        given = ALLOWED[state, "a" if state == 2 else "u"]
        heapq.heappush(open_, (cost + 3, edits + "I", place, given))
        if place < len(symbols):
            symbol = symbols[place]
            heapq.heappush(open_, (cost + 4, edits + "D", place + 1, state))
            if symbol != "d":
                late = 3 * symbol.isupper()
                heapq.heappush(open_, (cost + 3 + late, edits + "R", place + 1, given))
                if (state, symbol.lower()) in ALLOWED:
                    heapq.heappush(open_, (cost + late, edits + "K", place + 1, ALLOWED[state, symbol.lower()]))


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(5000):
        symbols = "".join(rng.choice("dsuaxSUAX") for _ in range(rng.randrange(14)))
        assert turn_repair.cheapest_edits(symbols)[:2] == search_all(symbols), symbols


def test_long_conversation():
    cost, edits, roles = turn_repair.cheapest_edits("s" + "ua" * 100_000 + "u")
    assert (cost, edits, roles[-2:]) == (3, "K" * 200_002 + "I", "ua")


# invented chat turns: conversation, turn, role, text, and a column named like a result
TURNS = [
    (1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Hi!", "x"), (1, 1, "assistant", "Hi!", "x"), (1, 4, "user", "Why", "x"),
    (2, None, None, None, "x"), (2, 0, "", "", None), (3, 7, "assistant", "Only me. \n", "x"), (4, 0, "user", "\t", "x"),
]


def test_report(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string, cost string").repartition(3)
    plans = turn_repair.plan_repairs(turns)
    found = {row.conv_id: row for row in turn_repair.repair_report(turns).collect()}
    assert found[1][1:8] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert found[2][1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert found[3][1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[4][1:8] == (0, 1, 0, 0, 0, 4, "D")
    repaired = turn_repair.repaired_turns(turns, plans).where("conv_id in (1, 3)")
    assert [tuple(row) for row in repaired.orderBy("conv_id", "position").collect()] == [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (3, 1, "user", ""), (3, 2, "assistant", "Only me. \n")
    ]
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert found[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
