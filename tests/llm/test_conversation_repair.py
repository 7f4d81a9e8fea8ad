"""Conversation repair against a search through all edits."""

from __future__ import annotations

import heapq
import random

from faregrid.llm import conversation_repair
from faregrid.llm.conversation_repair import cheapest_repair, repair_conversations

NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "pairs",
        ("pairs", "u"): "user"}


def brute_force(roles, faults):
    """Shortest path over whole audits."""
    heap, done = [(0, "", 0, "start")], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(roles) and state in ("start", "pairs"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(2, "I", at, NEXT.get((state, role))) for role in "ua"]
        if at < len(roles):
            steps.append((3, "D", at + 1, state))
            if faults[at] not in "bd":
                short = faults[at] == "t"
                steps.append((short, "K", at + 1, NEXT.get((state, roles[at]))))
                steps += [(2 + short, "R", at + 1, NEXT.get((state, role))) for role in "ua"]
        for more, edit, place, to in steps:
            if to:
                heapq.heappush(heap, (cost + more, audit + edit, place, to))


def test_cheapest_repair_equals_brute_force(monkeypatch):
    draw = random.Random(11)
    for _ in range(500):
        monkeypatch.setattr(conversation_repair, "SETTLE", draw.choice((2, 3, 1000)))
        size = draw.randrange(10)
        roles, faults = ("".join(draw.choices(letters, k=size)) for letters in ("suax", "---tbd"))
        assert cheapest_repair(roles, faults) == brute_force(roles, faults)


def test_long_conversation():
    cost, audit = cheapest_repair("ua" * 20_000 + "u", "-" * 40_001)
    assert (cost, audit) == (2, "K" * 40_001 + "I")


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 2)
    # Made-up chats with damaged turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, None, "system", "Be kind."), (2, 4, "user", "And?"), (2, 4, "user", "And?"), (2, 7, "user", "So"),
            (3, 0, "user", " \n"), (3, 1, None, None),
            (4, 2, "assistant", "Yes."), (4, 3, "tool", "42."), (4, 5, "", "Fine. ")]
    turns = spark.createDataFrame([(*row, "x") for row in rows],
                                  "conv_id int, turn int, role string, text string, place string")
    found = repair_conversations(turns)
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert {row[0]: row[1:] for row in map(tuple, found.conversations.collect())} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 2, 6, "KKDR"), 3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (1, 0, 0, 0, 2, 6, "IKRR")}
    assert sorted(map(tuple, found.turns.collect())) == [
        (1, 0, "user", "Hi.", 0), (1, 1, "assistant", "Hello!", 1), (2, 0, "system", "Be kind.", None),
        (2, 1, "user", "And?", 4), (2, 2, "assistant", "So", 7), (4, 0, "user", "", None),
        (4, 1, "assistant", "Yes.", 2), (4, 2, "user", "42.", 3), (4, 3, "assistant", "Fine. ", 5)]


def test_no_conversations(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.isEmpty() and found.turns.isEmpty()
