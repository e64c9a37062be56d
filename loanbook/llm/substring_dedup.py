"""Removal of passages that an earlier document already has.

Every run of ``window`` words is a window, known by a 64-bit hash. Words in a
window that also stands in a document with a smaller id are cut out. Texts
themselves are not compared, and neighbouring windows may repeat different
documents.

Windows are dealt in blocks. The smallest hash of ``ANCHOR_WORDS``
consecutive words inside a window names the window's block. Equal windows
always fall into the same block, wherever they stand, so each block is
searched by itself, and blocks spread over the cluster. A block holds the
hashes of its windows; reading it in the order of doc_id tells for each window
whether an earlier document has it. A phrase that very many documents share can
name a block too large for one task; the windows of such a block are grouped by
their own hashes instead, with partial aggregates. Every window belongs to exactly one
block, so none is missed where two blocks meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.words import Words, chunks, mix
from loanbook.session import checkpoint_dir, ship_package

WINDOW_WORDS = 50
ANCHOR_WORDS = 16
#: Windows of a block that one task reads; larger blocks are spread over all tasks.
BLOCK_WINDOWS = 100_000
_BASE, _INVERSE = np.uint64(0xD6E8FEB86659FD93), np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def _runs(hashes: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of all runs of so many consecutive words, for each size."""
    up = np.full(len(hashes) + 1, _BASE, np.uint64)
    down = np.full(len(hashes) + 1, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    return [mix((total[n:] - total[:-n]) * down[:len(total) - n]) if len(total) > n else np.zeros(0, np.uint64) for n in sizes]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _blocks(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """(block, doc_id, start, windows): the hashes of consecutive windows of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in chunks(batch.column(1)):
                words = Words(data, offsets)
                if len(words.hashes) < window:
                    continue
                grams, whole = _runs(words.hashes, (anchor, window))
                names = _least(grams, window - anchor + 1)
                row = np.repeat(np.arange(first, end), words.counts())[:len(whole)]
                place = np.arange(len(whole)) - words.bounds[row - first]
                inside = np.flatnonzero(place <= words.counts()[row - first] - window)
                row, place, names, whole = row[inside], place[inside], names[inside], whole[inside]
                if not len(row):
                    continue
                cuts = np.flatnonzero((names[1:] != names[:-1]) | (row[1:] != row[:-1])) + 1
                cuts = np.concatenate([[0], cuts])
                limits = pa.py_buffer((np.append(cuts, len(whole)) * 8).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[cuts].view(np.int64)), pa.array(ids[row[cuts]]), pa.array(place[cuts].astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(cuts), [None, limits, pa.py_buffer(whole)]),
                ], names=["block", "doc_id", "start", "windows"])

    return docs.mapInArrow(run, "block long, doc_id long, start int, windows binary")


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, first, last): runs of windows that also start in a smaller doc_id; input: ordered by block and doc_id."""
    open_block, seen, seen_in = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        block, doc, start = (batch.column(i).to_numpy() for i in range(3))
        column = batch.column(3)
        limits = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4) // 8
        # Blocks of a single entry can't repeat anything.
        shared = np.zeros(len(block), bool)
        shared[1:] = block[1:] == block[:-1]
        shared[:-1] |= shared[1:]
        shared |= (block == open_block) | (block == block[-1])
        rows = np.flatnonzero(shared)
        sizes = (limits[1:] - limits[:-1])[rows]
        row = np.repeat(rows, sizes)
        step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole = np.frombuffer(column.buffers()[2], np.uint64)[limits[row] + step]
        if block[0] != open_block:
            seen, seen_in = seen[:0], seen_in[:0]
        windows, owner = np.concatenate([seen, whole]), np.concatenate([seen_in, doc[row]])
        order = np.lexsort((owner, windows))
        fresh = np.ones(len(order), bool)
        fresh[1:] = windows[order][1:] != windows[order][:-1]
        least = np.empty(len(order), np.int64)
        least[order] = owner[order][fresh][np.cumsum(fresh) - 1]
        again = np.flatnonzero(owner[len(seen):] > least[len(seen):])
        # The last block may go on in the next batch.
        ours = order[fresh]
        in_last = np.concatenate([np.full(len(seen), block[0] == block[-1]), block[row] == block[-1]])
        ours = ours[in_last[ours]]
        open_block, seen, seen_in = block[-1], windows[ours], owner[ours]
        if len(again):
            place = start[row[again]] + step[again]
            cut = np.flatnonzero((row[again][1:] != row[again][:-1]) | (place[1:] != place[:-1] + 1)) + 1
            first, last = np.concatenate([[0], cut]), np.append(cut, len(again)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[again][first]]), pa.array(place[first].astype(np.int32)), pa.array(place[last].astype(np.int32))],
                names=["doc_id", "first", "last"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window, doc_id, place): a row for each window."""
    for batch in batches:
        column = batch.column(3)
        limits = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4) // 8 if len(column) else np.zeros(1, np.int32)
        for first in range(0, len(column), 1000):
            bounds = limits[first:first + 1001]
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(first, first + len(sizes)), sizes)
            place = batch.column(2).to_numpy()[row] + np.arange(bounds[0], bounds[-1]) - limits[row]
            whole = np.frombuffer(column.buffers()[2], np.int64)[bounds[0]:bounds[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(whole), batch.column(1).take(pa.array(row)), pa.array(place.astype(np.int32))],
                                             names=["window", "doc_id", "place"])


def _repeated_in_large(blocks: DataFrame) -> DataFrame:
    """As ``_repeated``, a row for each window, for blocks of any size and in any order."""
    windows = blocks.mapInArrow(_single_windows, "window long, doc_id long, place int")
    # Checkpointed so that Spark can split the join where one window is very frequent.
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")) \
        .where("earliest < latest").select("window", "earliest").checkpoint()
    return windows.join(earliest, "window").where("doc_id > earliest").select("doc_id", F.col("place").alias("first"), F.col("place").alias("last"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, first, last): word positions where windows start that a document with a smaller doc_id has too.

    Words are runs of characters other than white space, compared as they
    are. Rows without doc_id or text have no windows.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    blocks = _blocks(docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text"), window, anchor)
    large = blocks.groupBy("block").agg(F.sum(F.octet_length("windows") / 8).alias("n")).where(F.col("n") > block_windows).select("block").checkpoint()
    found_in = lambda part: part.repartition("block").sortWithinPartitions("block", "doc_id").mapInArrow(_repeated, "doc_id long, first int, last int")
    if large.isEmpty():
        return found_in(blocks)
    large = F.broadcast(large)  # at most one id for every ``block_windows`` words of text
    return found_in(blocks.join(large, "block", "left_anti")).unionByName(_repeated_in_large(blocks.join(large, "block", "left_semi")))


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the passages that an earlier document has.

    ``kept`` are the other words, joined by single spaces. A null text has no
    words. Rows that share a doc_id count as one document for each other.
    """
    spans = repeated_windows(docs, window, anchor, block_windows).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                cover = np.zeros(len(words) + 1, np.int64)
                if found.is_valid and len(found):
                    both = found.values.flatten()
                    np.add.at(cover, both[0].to_numpy(), 1)
                    np.add.at(cover, np.minimum(both[1].to_numpy() + window, len(words)), -1)
                    keep = np.cumsum(cover)[:-1] == 0
                    kept = [words[i] for i in np.flatnonzero(keep)]
                else:
                    kept = words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, gone, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
