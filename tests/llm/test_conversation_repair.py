"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from loanbook.llm import conversation_repair as repair

SOUND = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(cost, edits): the first in ASCII order of the cheapest edits of (initial, fault) rows."""
    heap, done, cost, found = [(0, "", 0, "")], set(), None, []
    while heap and (cost is None or heap[0][0] <= cost):
        item = heapq.heappop(heap)
        if item in done:
            continue
        done.add(item)
        c, edits, i, last = item
        if i == len(rows) and last in ("", "a"):
            cost = c
            found.append(edits)
        if len(edits) < 2 * len(rows) + 3:
            heapq.heappush(heap, (c + 2, edits + "I", i, SOUND[last]))
        if i < len(rows):
            initial, fault = rows[i]
            heapq.heappush(heap, (c + 3, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                own = c + (fault == "truncated")
                heapq.heappush(heap, (own + 2, edits + "R", i + 1, SOUND[last]))
                if initial == SOUND[last] or initial == "s" and not last:
                    heapq.heappush(heap, (own, edits + "K", i + 1, initial))
    return cost, min(found)


def search(rows):
    state, out = repair.Repair(), []
    for initial, fault in rows:
        out += state.push(initial, "text", fault, 0)
    return "".join(n.edit for n in out + state.finish())


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(1500):
        rows = [(rng.choice("uuaast "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 6))]
        assert search(rows) == cheapest(rows)[1], rows


def test_memory_holds_unresolved_rows_only():
    state, given, held = repair.Repair(), 0, 0
    for i in range(20_000):
        given += len(state.push("uaua s"[i % 6], "text.", None, i))
        held = max(held, i + 1 - given)
    assert held < 10


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 3, "user", " \n"), (2, None, None, None),
            (3, 1, "assistant", "Yes."), (3, None, "system", "Be kind."), (4, 0, "user", "One."), (4, 0, "assistant", "Two.")]
    got = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    by = {i: [(r.edit, r.role, r.text, r.fault) for r in got if r.conv_id == i] for i in range(1, 5)}
    assert by[1] == [("K", "user", "Hi.", None), ("D", None, "Hi.", "duplicate"), ("K", "assistant", "Hello", "truncated"), ("D", None, " \n", "blank")]
    assert by[2] == [("D", None, " ", "blank")]
    assert by[3] == [("K", "system", "Be kind.", None), ("I", "user", "", None), ("K", "assistant", "Yes.", None)]
    assert [r[0] for r in by[4]] == list(cheapest([("a", None), ("u", None)])[1])  # rows of one turn go by role
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
