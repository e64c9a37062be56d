"""Repair of conversations whose turns are missing, repeated, cut off or ascribed to the wrong role.

A sound conversation is a system message, if any, and then pairs of a user's and
an assistant's message. Rows can be kept, given another role or deleted, and
empty messages inserted. The cheapest edits are found by a Viterbi search over
what may come next.

The search reads a conversation row by row. Each state's best edits so far are a
branch of one tree of back-pointers with reference counts. Once all states that
survive share an ancestor, the edits up to it are final and are given out, so
memory holds unresolved rows only. Of edits that cost the same, those that come
first in ASCII order win. Unresolved suffixes are compared as a whole, by the
order of the branches they grow from. Where such a tie depends on how the
conversation ends, as with a user's messages only, all its rows stay unresolved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import ship_package

RE_ROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = r"\x20\x09-\x0D"
#: What has been said: nothing, a system message, a user's, an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that a state lacks next, as (initial, state after it).
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}

SCHEMA = "conv_id long, turn long, was string, fault string, edit string, role string, text string"


class Node:
    """An edit of one row, or an insertion, in the tree of edits."""

    __slots__ = ("before", "after", "uses", "edit", "role", "row")

    def __init__(self, before: Node | None, edit: str, role: str | None, row: tuple | None):
        self.before, self.edit, self.role, self.row = before, edit, role, row
        self.after: list[Node] = []
        self.uses = 0  # states whose best edits end here
        if before:
            before.after.append(self)

    def release(self) -> None:
        """Take back one use, and with it all edits that nothing else builds on."""
        self.uses -= 1
        node = self
        while not node.uses and not node.after and node.before:
            node.before.after.remove(node)
            node = node.before


@lru_cache(maxsize=1000)
def _moves(state: int, initial: str, fault: str | None) -> tuple[tuple[int, int, str], ...]:
    """(state after, cost, edits) of all useful ways to take a row: insertions, then one edit of it."""
    moves, cost, inserted = [], 0, ""
    for _ in range(3):  # more insertions lead back to where one was
        moves.append((state, cost + DELETE, f"{inserted}D"))
        if fault not in ("blank", "duplicate"):
            own = cost + CUT_OFF * (fault == "truncated")
            wanted, after = NEXT[state]
            moves.append((after, own, f"{inserted}K") if initial == wanted else (after, own + RE_ROLE, f"{inserted}R"))
            if state == START and initial == "s":
                moves.append((SYSTEM, own, f"{inserted}K"))
        state, cost, inserted = NEXT[state][1], cost + INSERT, f"{inserted}I"
    return tuple(moves)


class Repair:
    """The search through one conversation. ``push`` and ``finish`` return the edits that have become final."""

    def __init__(self):
        self.root = Node(None, "", None, None)
        self.root.uses = 1
        #: By state: its cost, the place of its edits in ASCII order among those of all states, and the last of them.
        self.best: dict[int, tuple[int, int, Node]] = {START: (0, 0, self.root)}

    def push(self, role: str, text: str, fault: str | None, turn: int | None) -> list[Node]:
        """Take the next row."""
        found: dict[int, tuple[int, int, str, int]] = {}
        for state, (cost, place, _) in self.best.items():
            for after, more, edits in _moves(state, role[:1], fault):
                # Two states' edits differ before either ends, so their order holds whatever follows.
                offer = (cost + more, place, edits, state)
                if after not in found or offer < found[after]:
                    found[after] = offer
        self._drop_hopeless(found)
        order = sorted(found, key=lambda s: found[s][1:3])
        old, self.best = self.best, {}
        for place, after in enumerate(order):
            cost, _, edits, state = found[after]
            self.best[after] = (cost, place, self._grow(old[state][2], state, edits, (turn, role, text, fault)))
        for _, _, node in old.values():
            node.release()
        return self._final()

    @staticmethod
    def _drop_hopeless(found: dict[int, tuple]) -> None:
        """Leave out states that can't win: whatever follows costs at most a deletion more after an assistant's message."""
        least = min((found[s][0] + more for s, more in ((ASSISTANT, 0), (USER, INSERT)) if s in found), default=None)
        for state, more in ((START, DELETE), (SYSTEM, 0)):
            if least is not None and state in found and found[state][0] > least + more:
                del found[state]

    @staticmethod
    def _grow(node: Node, state: int, edits: str, row: tuple | None) -> Node:
        for edit in edits:
            initial, after = NEXT[state]
            if edit == "I":
                node = Node(node, edit, ROLES[initial], None)
            else:
                node = Node(node, edit, {"D": None, "K": row[1], "R": ROLES[initial]}[edit], row)
            state = after
        node.uses += 1
        return node

    def _final(self) -> list[Node]:
        """Edits that all states share."""
        done = []
        while not self.root.uses and len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            done.append(self.root)
        return done

    def finish(self) -> list[Node]:
        """Take the end of the conversation."""
        missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, place, edits, state = min((cost + INSERT * len(missing[s]), place, missing[s], s) for s, (cost, place, _) in self.best.items())
        self._grow(self.best[state][2], state, edits, None)
        for _, _, node in self.best.values():
            node.release()
        return self._final()


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, copy): the first fault of each row; nulls in role and text are one space.

    'blank': nothing but white space. 'duplicate': the conversation had the same
    role and text before. 'truncated': no full stop, exclamation or question
    mark at the end. ``copy`` counts equal messages of a conversation.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))  # stays in the partition of its conversation
    fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    return rows.withColumn("copy", copy).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that make conversations sound, from rows (conv_id, turn, role, text).

    One row for each edit, in the order of the repaired conversation and with
    each conversation in one piece: ``edit`` is K (keep), R (other role), D
    (delete) or I (insert); ``was`` and ``turn`` are the role and turn of the
    row as it came, null for an insertion; ``role`` and ``text`` are those of
    the repaired message. Rows go by turn, nulls first; rows of one turn by role
    and text. Blank and duplicate rows are always deleted.
    """
    rows = with_faults(turns).sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select("conv_id", "turn", "role", "text", "fault")
    ship_package(turns.sparkSession)

    def given(conv: int | None, nodes: list[Node]) -> Iterator[tuple]:
        for n in nodes:
            turn, was, text, fault = n.row or (None, None, "", None)
            yield conv, turn, was, fault, n.edit, n.role, text

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search, now, done = None, None, []
        table = lambda: pd.DataFrame(done, columns=["conv_id", "turn", "was", "fault", "edit", "role", "text"]).astype({"conv_id": "Int64", "turn": "Int64"})
        for frame in frames:
            for conv, turn, role, text, fault in zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in frame), strict=True):
                if search is None or conv != now:
                    if search:
                        done += given(now, search.finish())
                    search, now = Repair(), conv
                done += given(conv, search.push(role, text, fault, turn))
            yield table()
            done = []
        if search:
            done += given(now, search.finish())
            yield table()

    return rows.mapInPandas(run, SCHEMA)
