"""Alignment of two tokenizers over the same texts.

Both token sequences of a text end at byte offsets. Where both have an end, the
tokens before it form a group; between any two neighbouring ends of either one,
exactly one token of each overlaps. Aligning texts is therefore merging two
sorted lists of ends.

Words recur, so texts are cut into stretches between which neither tokenizer
has a token. Each distinct stretch is encoded and aligned once and remembered
for a while; a text's alignment is that of its stretches in order.

The ends of many stretches are laid end to end, and the merge is divided by merge
paths: a binary search along each diagonal of the merge finds how many ends of
either list come before it. That cuts the merge into pieces of equal work,
whatever the stretches' lengths. Pieces are merged independently; each finds the
overlaps that end in it. Groups that a boundary between pieces cuts are stitched
by counting common ends over all pieces.

Pairs of ids are then counted over the corpus. The most frequent ones are sent
to all tasks, the rest are joined by a shuffle.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField
from tokenizers import Tokenizer

from loanbook.llm.columns import add_columns
from loanbook.llm.words import chunks
from loanbook.session import checkpoint_dir, run_dir

#: Merged ends in one piece.
PIECE = 1 << 16
#: Pairs of ids sent to all tasks, some 40 MB in memory; rarer ones are joined.
SENT_PAIRS = 500_000
#: Characters of distinct stretches whose alignment a worker remembers, some 100 MB in memory.
REMEMBERED = 3_000_000
#: Stretches that tokenizer A reads as one text, which costs less than one by one.
JOINED = 1000
#: Neither vocabulary has a token that holds a character followed by a space, and what follows is split alike after any character.
_STRETCHES = re.compile(r"(?<=\S)(?= +\S)")


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it can be seen, else the next one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Pair:
    """Tokenizers A (byte-level BPE, a JSON file) and B (a SentencePiece model), with the bytes of their tokens."""

    def __init__(self, a: bytes, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the other cores
        self.a = Tokenizer.from_str(a.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        plain = byte_alphabet()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(plain[c] for c in t) if all(c in plain for c in t) else t.encode() for t in tokens]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.bytes_a, self.bytes_b)]
        # Ids as text, followed by what can stand behind them in a list of groups.
        self.written = [[np.array([f"{i}{mark}" for i in range(len(table))], object) for mark in ",|;"] for table in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        """Start without remembered stretches."""
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.counts, self.links, self.bounds = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _encode_a(self, parts: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches by A, and how many each has; ``lengths`` are in bytes."""
        joined, start = [], 0
        for i, part in enumerate(parts, 1):
            # White space at the end of a text would be split otherwise before another stretch.
            if i - start == JOINED or i == len(parts) or part[-1].isspace():
                joined.append("".join(parts[start:i]))
                start = i
        ids = _flat([e.ids for e in self.a.encode_batch_fast(joined, add_special_tokens=False)])
        ends, wanted = np.cumsum(self.sizes[0][ids]), np.cumsum(lengths)
        last = np.searchsorted(ends, wanted)
        if len(ends) and ends[-1] == wanted[-1] and (ends[last] == wanted).all():
            return ids, np.diff(last, prepend=-1)
        own = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]  # A changes some text
        return _flat(own), np.array(list(map(len, own)))

    def encode(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all stretches by A and by B, and how many each stretch has; none if the tokens of either do not spell it.

        Stretches start with a space, which B adds itself.
        """
        raw = [p.encode() for p in parts]
        b = self.b.encode([p[1:] for p in parts], num_threads=1)
        coded = [self._encode_a(parts, np.array(list(map(len, raw)))), (_flat(b), np.array(list(map(len, b))))]
        same = np.ones(len(parts), bool)
        for table, sizes, (ids, counts) in zip((self.bytes_a, self.bytes_b), self.sizes, coded, strict=True):
            spelled = b"".join(map(table.__getitem__, ids.tolist()))
            ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(counts))].tolist()
            same &= [spelled[i:j] == r for i, j, r in zip(ends[:-1], ends[1:], raw, strict=True)]
        return [ids[np.repeat(same, counts)] for ids, counts in coded], [counts * same for _, counts in coded]

    def look_up(self, parts: list[str]) -> np.ndarray:
        """Where the alignment of each stretch is remembered; new ones are aligned first."""
        if new := [p for p in dict.fromkeys(parts) if p not in self.known]:
            counts, groups, links = _aligned(self, *self.encode(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.chars += sum(map(len, new))
            self.groups += groups
            self.counts, self.links = np.concatenate([self.counts, counts]), np.concatenate([self.links, links])
            self.bounds = np.append(0, np.cumsum(self.counts[:, 3]))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


@lru_cache(maxsize=2)
def _pair(a: bytes, b: bytes) -> Pair:
    return Pair(a, b)


def merge_path(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` merged elements of two sorted arrays are from ``a``; of equal ones, a's comes first."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens (indices in ``a`` and in ``b``), and the group of each token of ``a`` and of ``b``.

    ``a`` and ``b`` are ascending ends of tokens with the same last element.
    """
    cuts = np.arange(0, len(a) + len(b) + piece, piece).clip(max=len(a) + len(b))
    in_a = np.array([merge_path(a, b, d) for d in cuts])
    in_b = cuts - in_a
    found, common_a, common_b = [], np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    for a0, a1, b0, b1 in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:], strict=True):
        # An end of a lies in the first token of b that ends there or later.
        own_a = np.arange(a0, a1)
        over = np.searchsorted(b[b0:b1], a[a0:a1]) + b0
        common_a[a0:a1] = b[over] == a[a0:a1]
        # So does an end of b, unless a has it as well; that one may be the last of the piece before.
        back = max(a0 - 1, 0)
        under = np.searchsorted(a[back:a1], b[b0:b1]) + back
        common_b[b0:b1] = a[np.minimum(under, len(a) - 1)] == b[b0:b1]
        alone = common_b[b0:b1] == 0
        found += [(own_a, over), (under[alone], np.arange(b0, b1)[alone])]
    groups = [np.cumsum(c) - c for c in (common_a, common_b)]
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]), *groups


def _written(pair: Pair, ids: list[np.ndarray], groups: list[np.ndarray], rows: list[np.ndarray], count: int) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each row: ids by group, those of A first."""
    side = np.repeat([0, 1], [len(x) for x in ids])
    group = np.concatenate(groups)
    order = np.argsort(group * 2 + side, kind="stable")
    side, group, row = side[order], group[order], np.concatenate(rows)[order]
    mark = np.ones(len(order), np.int64) * 2
    mark[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    own, out = np.concatenate(ids)[order], np.empty(len(order), object)
    for s in (0, 1):
        for m in (0, 1, 2):
            at = (side == s) & (mark == m)
            out[at] = pair.written[s][m][own[at]]
    bounds = np.searchsorted(row, np.arange(count + 1))
    return ["".join(out[i:j])[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def align(docs: DataFrame, a: bytes, b: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of the tokens of a space and each text; ``text`` itself is left out.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlapping pairs of
    tokens), ``groups`` (``a1,a2|b1;a3|b2``: the ids of each group), and
    ``pairs`` with ``times``: each distinct overlapping pair of ids, as
    ``id of A * vocabulary of B + id of B``, and how often it occurs. All are
    zero or empty for a null or empty text and for one that the tokens of
    either tokenizer do not spell exactly. Other columns pass through, unless
    they have one of these names.
    """
    sent = docs.sparkSession.sparkContext.broadcast((a, b))  # two vocabulary files: some 2 MB

    def compute(texts: pa.Array) -> list[pa.Array]:
        pair, done = _pair(*sent.value), []
        for start, end, _, _ in chunks(texts):
            done.append(_aligned_texts(pair, texts[start:end].to_pylist()))
            if pair.chars > REMEMBERED:
                pair.forget()
        return [pa.concat_arrays(column) for column in zip(*done, strict=True)]

    new = [StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] \
        + [StructField("groups", StringType()), StructField("pairs", ArrayType(LongType(), False)), StructField("times", ArrayType(IntegerType(), False))]
    return add_columns(docs, text, new, compute).drop(text)


def _aligned(pair: Pair, ids: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Alignment of stretches, given their ids by A and B and how many each has.

    Returns the numbers of tokens of A, tokens of B, groups and overlaps of
    each stretch, its groups as text, and the id pairs of all overlaps in order
    of the stretches.
    """
    count = len(counts[0])
    if not len(ids[0]):
        return np.zeros((count, 4), np.int64), [""] * count, np.zeros(0, np.int64)
    over_a, over_b, *groups = overlaps(*(np.cumsum(pair.sizes[s][ids[s]]) for s in (0, 1)))
    rows = [np.repeat(np.arange(count), n) for n in counts]
    row = rows[0][over_a]
    links = (ids[0][over_a] * len(pair.bytes_b) + ids[1][over_b])[np.argsort(row, kind="stable")]
    first = np.append(True, groups[0][1:] != groups[0][:-1])  # a group's first token of A
    counted = [np.bincount(r, minlength=count) for r in (rows[0][first], row)]
    return np.stack([*counts, *counted], axis=1), _written(pair, ids, groups, rows, count), links


def _aligned_texts(pair: Pair, texts: list[str | None]) -> list[pa.Array]:
    """The new columns of ``align`` for some texts."""
    split = [_STRETCHES.split(f" {t}") if t else [] for t in texts]
    row = np.repeat(np.arange(len(texts)), list(map(len, split)))
    at = pair.look_up(list(chain.from_iterable(split)))
    strange = np.zeros(len(texts), bool)
    strange[row[pair.counts[at, 0] == 0]] = True  # a stretch is not spelled by its tokens
    at, row = at[~strange[row]], row[~strange[row]]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(pair.counts[at], axis=0)])[bounds]
    own = at.tolist()
    groups = [";".join(map(pair.groups.__getitem__, own[i:j])) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    # The overlaps of all stretches, each text's after those of the one before.
    counts = pair.counts[at, 3]
    place = np.repeat(pair.bounds[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    width = len(pair.bytes_a) * len(pair.bytes_b)
    keys, times = np.unique(np.repeat(row * width, counts) + pair.links[place], return_counts=True)
    of, keys = np.divmod(keys, width)
    ends = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
    return [*(pa.array(n) for n in np.diff(totals, axis=0).T.copy()), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(ends, pa.array(keys)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))]


def pair_counts(aligned: DataFrame, vocabulary_b: int) -> DataFrame:
    """(pair, documents, best): how many rows have a pair, and whether no other pair with the same id of A is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    first = F.floor(F.col("pair") / vocabulary_b)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))  # at most one row for each id of A
    return counts.join(F.broadcast(most), first == F.col("first")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its overlaps by pairs that are best for their id of A, and ``count_sum``, the counts of all its overlaps.

    ``aligned`` needs a column ``_row`` that tells its rows apart.
    """
    # The lowest count, as a power of two, from which on all pairs can be sent.
    sizes = counts.groupBy(F.floor(F.log2("documents")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for r in sizes:
        total += r["count"]
        if total > sent_pairs:
            break
        least = 1 << int(r["power"])
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("_row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    looked_up = links.join(F.broadcast(counts.where(F.col("documents") >= least)), "pair", "left")
    rare = looked_up.where("documents is null").select("_row", "pair", "times").join(counts.where(F.col("documents") < least), "pair")
    add = lambda df: df.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    sums = add(looked_up.where("documents is not null")).unionByName(add(rare)).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"])


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of A and B in a folder that the driver can read, by default TOKENIZER_DIR."""
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            out.append(f.read())
    return out[0], out[1]


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    checkpoint_dir(spark)
    a, b = read_vocabularies()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = run_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    align(docs, a, b).withColumn("groups_sha256", digest).drop("groups").withColumn("_row", F.monotonically_increasing_id()).write.parquet(kept)
    aligned = spark.read.parquet(kept)
    counts = pair_counts(aligned, _pair(a, b).b.get_piece_size()).checkpoint()
    return with_pair_counts(aligned, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
