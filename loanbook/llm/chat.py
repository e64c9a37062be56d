"""Chat logs to training text.

A chat log holds events: pieces of a message as they were streamed, edits that
replace it, and regenerations that start it anew. Events are partitioned by
message, put in sequence and folded into the final text. Messages are then
rendered with markers for their role and end:

    <|im_start|>user
    How do I ...?
    <|im_end|>

A marker inside a text, as a user might type it, gets a backslash before it.
``parse`` undoes that, so every text can be read back from the output exactly.

Neither step holds a whole conversation in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
_MARKER = r"(?:<\|im_start\|>|<\|im_end\|>)"
_PLAIN, _ESCAPED = re.compile(rf"(\\*{_MARKER})"), re.compile(rf"\\(\\*{_MARKER})")


def escape(text: str) -> str:
    """Put a backslash before every marker, and before any backslashes in front of it."""
    return _PLAIN.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message as training text, and from where to where its own text stands in it."""
    head = f"{START}{escape(role)}\n"
    body = escape(text)
    return f"{head}{body}\n{END}\n", len(head), len(head) + len(body)


def parse(segment: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, _, rest = segment.removeprefix(START).partition("\n")
    return unescape(role), unescape(rest.removesuffix(f"\n{END}\n"))


def fold(events: Iterable[tuple[str | None, str | None]]) -> str:
    """The final text of one message from its (kind, text) events in order."""
    pieces: list[str] = []
    for kind, text in events:
        if kind in ("edit", "regenerate"):
            pieces.clear()
        if kind != "regenerate":
            pieces.append(text or "")
    return "".join(pieces)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) from events (conv_id, message, seq, kind, role, text).

    ``message`` orders the messages of a conversation. ``kind`` is ``delta``
    (more text; also if null), ``edit`` (the whole text anew) or ``regenerate``
    (start over). Events delivered twice count once; of different events with
    the same ``seq``, the first by kind and text counts. The role is that of
    the first event that has one, else empty. A line break in a role becomes a
    space.
    """
    rows = events.select("conv_id", "message", "seq", "kind", F.regexp_replace("role", r"\n", " ").alias("role"), "text") \
        .repartition("conv_id", "message").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")

    ship_package(events.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, role, log, last, done = None, "", [], None, []
        for frame in frames:
            for conv, message, seq, kind, by, text in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
                if (conv, message) != key:
                    if key is not None:
                        done.append((*key, role, fold(log)))
                    key, role, log, last = (conv, message), "", [], None
                role = role or by or ""
                if seq is None or seq != last:
                    if kind in ("edit", "regenerate"):
                        log = []  # what it replaces need not be kept
                    log.append((kind, text))
                last = seq
            yield pd.DataFrame(done, columns=["conv_id", "message", "role", "text"])
            done = []
        if key is not None:
            yield pd.DataFrame([(*key, role, fold(log))], columns=["conv_id", "message", "role", "text"])

    return rows.mapInPandas(run, "conv_id long, message string, role string, text string")


def format_messages(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, message, segment, loss_start, loss_end): rendered messages.

    The segments of a conversation, in the order of ``message``, are its
    training text. The loss mask covers code points ``loss_start`` up to
    ``loss_end`` of a segment: the text of messages by ``learn_from``.
    """

    ship_package(messages.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            done = [render(role or "", text or "") for role, text in zip(frame["role"], frame["text"], strict=True)]
            learnt = [role == learn_from for role in frame["role"]]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "message": frame["message"], "segment": [s for s, _, _ in done],
                "loss_start": [a if yes else 0 for (_, a, _), yes in zip(done, learnt, strict=True)],
                "loss_end": [b if yes else 0 for (_, _, b), yes in zip(done, learnt, strict=True)],
            })

    return messages.select("conv_id", "message", "role", "text").mapInPandas(run, "conv_id long, message string, segment string, loss_start int, loss_end int")


def format_chats(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Rendered messages of all conversations in a log of events."""
    return format_messages(final_messages(events), learn_from)
