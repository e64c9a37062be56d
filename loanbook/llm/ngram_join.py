"""Join of documents by the Jaccard similarity of their word n-grams.

The join finds the groups that all links between documents form, without
listing the pairs inside a group.

1. **Signatures.** Each text becomes its set of distinct shingle hashes. Sets
   are banded by size. Within a band, shingles are dealt into parts, several
   times over. One key stands for the content of one part. There are so many
   parts that two similar sets have an equal one, but for a chance of ``RARE``.
   Parts hold several shingles each, so texts that merely share a passage
   seldom meet. Sets of up to ``SMALL`` shingles use a few of their smallest
   hashes. Equal sets count as one node from here on.
2. **Candidate groups** are the connected components of nodes that share keys.
3. **Tiles.** Each group is checked in tiles of bounded size, ordered by set
   size. A hashed bitmap for each set bounds from below how many shingles two
   sets differ in, hence their overlap from above; only pairs that pass are
   intersected exactly as sorted arrays. A node leaves the search as soon as it
   is linked, so a group of near copies costs about one comparison for each.
4. A group larger than one tile is finished across tiles: nodes outside its
   largest class are compared with all nodes of the group that are not yet in
   their own class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.words import Words, chunks, mix, shingles
from loanbook.operators.graph import components, sized
from loanbook.session import checkpoint_dir, ship_package

#: Sets up to this size are matched by single shingles instead of parts.
SMALL = 30
#: Each band's largest size over its smallest.
BAND = 1.3
#: How often shingles are dealt into parts: once for each half of two hashes.
DEALS = 4
#: How likely two sets that are just similar enough may be to have no part in common.
RARE = 1e-8
#: Shingles in one tile: 32 MB of hashes.
TILE_SHINGLES = 4_000_000
#: Least bits of a set's bitmap; larger sets have two for each shingle.
BITMAP_BITS = 1024
#: Bits of the filter that keeps keys of a single text out of the shuffle: 2 MB at any size of the corpus.
FILTER_BITS = 1 << 24


@lru_cache(maxsize=4096)
def _parts(band: int, num: int, den: int) -> int:
    """Parts in each deal of a band.

    A set of the band differs from a similar one that is no smaller in at most
    ``high * (den - num) / num`` shingles. A part stays equal if none of them
    falls into it. That all parts are hit is no likelier than if each were hit
    independently of the others.
    """
    differ, parts = int(SMALL * BAND ** (band + 1) * (den - num) / num) + 1, 2
    while DEALS * parts * np.log1p(-((1 - 1 / parts) ** differ)) > np.log(RARE):
        parts += 1
    return parts


def _keys(s: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of a sorted set of hashes; two similar sets have at least one in common."""
    out = [np.zeros(0, np.uint64)]
    if len(s) and len(s) * num <= SMALL * den:
        out.append(mix(s[:len(s) - -(-len(s) * num // den) + 1]))
    if len(s) <= SMALL:
        return np.concatenate(out)
    # Each deal goes by 32 bits of its own. All deals of a band are summed at once.
    more = mix(s)
    bits = np.stack([half for h in (s, more) for half in (h >> np.uint64(32), h & np.uint64(0xFFFFFFFF))])
    # The smaller set of a similar pair has a size from len(s) * num / den to len(s).
    for band in range(max(0, _band(len(s) * num / den)), _band(len(s)) + 1):
        parts = _parts(band, num, den)
        place = (bits * np.uint64(parts) >> np.uint64(32)).astype(np.int64) + np.arange(DEALS)[:, None] * parts
        sums = np.zeros(DEALS * parts, np.uint64)
        np.add.at(sums, place.ravel(), np.tile(more, DEALS))
        filled = np.flatnonzero(sums)
        out.append(mix(sums[filled] + mix(filled.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(out)


def _band(size: float) -> int:
    """Band of a set size: the largest b with SMALL * BAND**b < size (-1 if none)."""
    return int(np.ceil(np.log(size / SMALL) / np.log(BAND) - 1e-9)) - 1 if size > SMALL else -1


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in chunks(texts):
        hashes, bounds = shingles(Words(data, offsets, lower=True), size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def _node(s: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def _nodes(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, node): equal sets have the same node, empty ones none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s) if len(s) else None) for s in _sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.int64())],
                names=["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long")


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key modulo the width."""
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    rows = keys.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _node_keys(docs: DataFrame, size: int, num: int, den: int, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, node) for every key of every text, without most of those that the filter ``wanted`` lacks."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, nodes = set(), [], []
            for s in _sets(batch.column(0), size):
                if len(s) and (node := _node(s)) not in seen:
                    seen.add(node)
                    own = _keys(s, num, den)
                    if sent.value is not None:
                        bit = own & np.uint64(FILTER_BITS - 1)
                        own = own[(sent.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1]
                    keys.append(own)
                    nodes.append(np.full(len(keys[-1]), node))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return docs.select("text").mapInArrow(run, "key long, node long")


def _bitmap(s: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each hash value modulo the width, flipped by every shingle that has it."""
    flips = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def _bitmap_bits(size: int) -> int:
    return max(BITMAP_BITS, 1 << int(2 * size - 1).bit_length())


def linked(sets: list[np.ndarray], num: int, den: int, classes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect what all pairs of at least ``num / den`` similarity connect.

    With ``classes``, pairs within a class are known to be connected already.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bits = np.array([_bitmap_bits(n) for n in sizes])
    maps: dict[int, tuple[int, np.ndarray]] = {}  # by width: first node and bitmaps of all that nodes of this width can be similar to
    groups = np.arange(len(sets)) if classes is None else np.unique(np.asarray(classes)[order], return_inverse=True)[1]
    waiting = np.ones(len(sets), bool)
    left = np.arange(len(sets))  # nodes whose class has not been reached, by size
    found: list[tuple[int, int]] = []
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        queue = list(np.flatnonzero(groups == groups[start])) if classes is not None else [start]
        waiting[queue] = False
        while queue:
            i = queue.pop()
            left = left[waiting[left]]
            # Tiles of a band: only sizes that can reach the similarity.
            lo = np.searchsorted(sizes[left], -(-sizes[i] * num // den), "left")
            hi = np.searchsorted(sizes[left], sizes[i] * den // num, "right")
            near = left[lo:hi]
            if not len(near):
                continue
            if bits[i] not in maps:
                own = sizes[bits == bits[i]]
                first, end = np.searchsorted(sizes, -(-own[0] * num // den), "left"), np.searchsorted(sizes, own[-1] * den // num, "right")
                maps[bits[i]] = (first, np.stack([_bitmap(sets[j], bits[i]) for j in order[first:end]]))
            first, rows = maps[bits[i]]
            apart = np.bitwise_count(rows[near - first] ^ rows[i - first]).sum(axis=1, dtype=np.int64)
            both = sizes[near] + sizes[i]
            for j in near[(both - apart) * den >= (both + apart) * num]:
                if not waiting[j]:
                    continue
                a, b = sets[order[i]], sets[order[j]]
                merged = np.sort(np.concatenate([a, b]), kind="stable")
                same = int(np.count_nonzero(merged[1:] == merged[:-1]))
                if same * den >= (len(a) + len(b) - same) * num:
                    found.append((int(order[i]), int(order[j])))
                    own = np.flatnonzero(groups == groups[j]) if classes is not None else [j]
                    waiting[own] = False
                    queue.extend(own)
    return found


def _links(rows: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """(u, v): links found among the texts of each (part, tile); rows: part, tile, node, class, text."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        nodes = group["node"].to_numpy()
        known = None if group["class"].isna().all() else group["class"].fillna(0).to_numpy()
        found = linked(list(_sets(pa.array(group["text"], pa.large_string()), size)), num, den, known)
        return pd.DataFrame({"u": [nodes[i] for i, _ in found], "v": [nodes[j] for _, j in found]}, dtype="int64")

    return rows.select("part", "tile", "node", "class", "text").groupBy("part", "tile").applyInPandas(run, "u long, v long")


def similar_groups(docs: DataFrame, shingle_words: int = 5, similarity: tuple[int, int] = (8, 10), tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of distinct
    ``shingle_words``-word shingles is at least ``similarity``, a fraction.
    ``component_id`` is the smallest doc_id that can be reached by links.
    Letters A-Z count as a-z. A text with fewer words is one shingle; a null
    text or one without words has none and links with nothing. Rows that
    repeat a doc_id each get a row; a null doc_id has its group's component.
    """
    num, den = similarity
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    nodes = sized(_nodes(docs, shingle_words))

    keys = _node_keys(docs, shingle_words, num, den)
    shared = sized(keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most"))
    again = _node_keys(docs, shingle_words, num, den, _key_filter(shared))
    near = again.join(shared, "key").where("node != least").select("node", "least").distinct()
    parts = sized(components(near, "node", "least").withColumnRenamed("component", "part"))

    # One text for each node, and as many tiles as the group needs.
    sample = nodes.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = sample.join(parts, "node")
    tiles = members.groupBy("part").agg(F.ceil(F.sum("n") / tile_shingles).cast("int").alias("tiles"))
    members = sized(members.join(tiles, "part").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int")))
    texts = docs.join(members, "doc_id")
    links = _links(texts.withColumn("class", F.lit(None).cast("long")), shingle_words, num, den)
    links = sized(links)
    classes = components(links, "u", "v")

    wide = members.where("tiles > 1")
    if wide.limit(1).count():
        classes = _across_tiles(docs, wide, links, classes, tile_shingles, shingle_words, num, den)

    labelled = nodes.join(classes.withColumnRenamed("component", "class"), "node", "left") \
        .withColumn("class", F.coalesce("class", "node"))
    least = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "class", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _across_tiles(docs: DataFrame, wide: DataFrame, links: DataFrame, classes: DataFrame, tile_shingles: int, size: int, num: int, den: int) -> DataFrame:
    """Classes after comparing, in groups of several tiles, what single tiles could not."""
    # First one node of each class: near copies usually join here.
    for last in (False, True):
        now = wide.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node")).drop("component")
        sums = now.groupBy("part", "class").agg(F.sum("n").alias("size"), F.min("node").alias("node"))
        ranked = sums.withColumn("largest", F.max(F.struct("size", "class")).over(Window.partitionBy("part"))["class"])
        if not last:
            heads = now.join(ranked.select("node"), "node")
            needed = heads.groupBy("part").agg(F.ceil(F.sum("n") / tile_shingles).cast("int").alias("needed"))
            rows = heads.join(needed, "part").withColumn("tile", F.pmod(F.xxhash64("class"), "needed").cast("int"))
        else:
            now = now.join(ranked.select("part", "class", "largest"), ["part", "class"])
            minor = now.where("class != largest")
            blocks = minor.groupBy("part").agg(F.ceil(F.sum("n") / tile_shingles).cast("int").alias("blocks"))
            now = now.join(blocks, "part")
            # Block b of the rest meets every tile of its group, and so every node.
            block = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
            meets = now.withColumn("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("t", F.col("tile"))
            brings = now.where("class != largest").withColumn("b", block).withColumn("t", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            rows = meets.unionByName(brings).withColumn("tile", F.col("b") * F.col("tiles") + F.col("t"))
        found = _links(docs.join(rows.select("part", "tile", "node", "class", "doc_id"), "doc_id"), size, num, den)
        links = sized(links.unionByName(found))
        classes = components(links, "u", "v")
    return classes


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, (90, 100))
