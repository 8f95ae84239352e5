"""Conversation repair against a search over all edits, on made-up turns."""

import heapq
import random

import pytest

from trunkline.llm.conversation_repair import apply_audit, cheapest_audit, find_faults, repair_conversations

NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "end"}, "end": {"u": "user"}}


def _search(initials, faults):
    heap, done = [(0, "", 0, "start")], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(initials) and state in ("start", "end"):
            return cost, audit
        for role, then in NEXT[state].items():
            if role != "s":
                heapq.heappush(heap, (cost + 2, audit + "I", i, then))
            if i < len(initials) and faults[i] in "t-" and (initials[i] == role or role != "s"):
                price = (faults[i] == "t") + 2 * (initials[i] != role)
                heapq.heappush(heap, (cost + price, audit + ("K" if initials[i] == role else "R"), i + 1, then))
        if i < len(initials):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))


def test_audits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for _ in range(4000):
        n = rng.choice([0, 1, 2, 3, 5, 8, 40])
        initials, faults = ("".join(rng.choice(of) for _ in range(n)) for of in ("suaua ", "bdt----"))
        assert cheapest_audit(initials, faults) == _search(initials, faults), (initials, faults)


def test_faults_by_order_of_checks():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "cut"), ("user", "cut"), ("user", "end! ")]
    assert find_faults(turns) == "-d-bbtd-"


def test_edits_are_applied_in_place():
    turns = [("system", "s."), ("assistant", "a."), ("tool", "t."), ("user", "u.")]
    assert apply_audit(turns, "KIKRDI") == [("system", "s."), ("user", ""), ("assistant", "a."), ("user", "t."), ("assistant", "")]


@pytest.fixture(scope="module")
def rows():
    return [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes"), (1, 4, "assistant", "Yes"),
        (2, None, None, "x."), (2, 3, "user", None),
        (None, 1, "user", "Alone."), (3, 2, "user", ""),
    ]


def test_conversations_with_odd_rows(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:8] for r in repair_conversations(turns).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKKD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "KI"), 3: (0, 1, 0, 0, 0, 3, "D"),
    }
    assert repair_conversations(turns.limit(0)).collect() == []
