"""Removal of boilerplate lines by a tree of line templates.

As in the Drain log parser (He et al., 2017), a line goes down a tree of fixed
depth: by its number of words, then by its first words and its last, where
words with digits count as variable fields. The rest of the line is cut into a
few fields. Lines of a leaf that agree in all but one field share a template,
and the differing field is variable. A line follows one template for each field
that can be left out, and a leaf holds any number of templates.

A template that stands in many documents recurs. It is boilerplate if it also
has many different surroundings: the nearest lines before and after it that
follow no recurring template, so that a block of several lines is judged as a
whole. Copies of a document have the same surroundings and count once. Near
copies differ in a few lines; a document with less than ``OWN_SHARE`` of its
words in lines of its own is taken for one and doesn't count. Text that only
copies share is not this operator's task and stays.

Counts are partial aggregates, so a very frequent line is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.words import Words, chunks, mix
from loanbook.session import checkpoint_dir, ship_package

LEADING_WORDS = 3
FIELDS = 4
MIN_DOCUMENTS = 10
OWN_SHARE = 0.2
_VARIABLE = np.uint64(0x5851F42D4C957F2D)


def _lines(texts: pa.Array, keys: pa.Array) -> Iterator[pa.RecordBatch]:
    """A row for each line that has words: its place, number of words, leaf, whole content and templates."""
    for start, end, data, offsets in chunks(texts):
        words = Words(data, offsets)
        if not len(words.hashes):
            continue
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        hashes = np.where(digits[words.ends] > digits[words.starts], _VARIABLE, words.hashes)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        row = np.repeat(np.arange(end - start), words.counts())
        line = breaks[words.starts] - breaks[offsets[row]]
        first = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (row[1:] != row[:-1])]))
        size = np.diff(np.append(first, len(line)))
        place = np.arange(len(line)) - np.repeat(first, size)
        leaf = mix(size.astype(np.uint64) ^ hashes[first + size - 1])
        for i in range(LEADING_WORDS):
            leaf = np.where(size > i, mix(leaf + hashes[np.minimum(first + i, len(hashes) - 1)]), leaf)
        # Hash of each field: the words that fall into it, with their places.
        field = np.minimum(place * FIELDS // np.repeat(size, size), FIELDS - 1)
        placed = mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        parts = np.stack([np.add.reduceat(np.where(field == i, placed, np.uint64(0)), first) for i in range(FIELDS)])
        together = parts.sum(axis=0, dtype=np.uint64)
        templates = [mix(mix(together - part + np.uint64(i)) + leaf) for i, part in enumerate(parts)]
        yield pa.RecordBatch.from_arrays(
            [keys.slice(start, end - start).take(pa.array(row[first])), pa.array(line[first].astype(np.int32)), pa.array(size.astype(np.int32)),
             *(pa.array(x.view(np.int64)) for x in (leaf, mix(together + size.astype(np.uint64)), *templates))],
            names=["row", "line", "words", "leaf", "whole", *(f"t{i}" for i in range(FIELDS))])


def boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row, line): the lines of each text that follow a boilerplate template; docs: row, text."""
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _lines(batch.column(1), batch.column(0))

    templates = [f"t{i}" for i in range(FIELDS)]
    lines = docs.select("row", "text").mapInArrow(run, "row long, line int, words int, leaf long, whole long, " + ", ".join(f"{t} long" for t in templates))
    lines = lines.checkpoint()
    # Key tables are checkpointed so that Spark can split the joins' largest partitions.
    busy = lines.groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf").checkpoint()
    named = lines.join(busy, "leaf").select("row", "line", F.explode(F.array(*templates)).alias("template"))
    recurring = named.groupBy("template").agg(F.countDistinct("row").alias("documents")).where(F.col("documents") >= min_documents)
    shared = named.join(recurring.select("template").checkpoint(), "template").select("row", "line", "template").checkpoint()
    boilerplate = _surroundings(lines, shared).groupBy("template").agg(F.countDistinct("near").alias("surroundings")) \
        .where(F.col("surroundings") >= min_documents).select("template").checkpoint()
    return shared.join(boilerplate, "template").select("row", "line").distinct()


def _surroundings(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """(row, template, near): what stands around each recurring template in each document that is no near copy."""
    both = lines.select("row", "line", "words", "whole", F.lit(None).cast("long").alias("template")) \
        .unionByName(shared.select("row", "line", F.lit(0).alias("words"), F.lit(None).cast("long").alias("whole"), "template"))
    each = both.repartition("row").groupBy("row", "line").agg(F.max("words").alias("words"), F.max("whole").alias("whole"), F.collect_set("template").alias("templates"))
    own = F.size("templates") == 0
    document = Window.partitionBy("row")
    nearest = [F.last(F.when(own, F.col("whole")), ignorenulls=True).over(document.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
               for order in (F.col("line"), F.col("line").desc())]
    share = F.sum(F.when(own, F.col("words")).otherwise(0)).over(document) / F.sum("words").over(document)
    placed = each.select("row", "templates", F.xxhash64(*(F.coalesce(x, F.lit(0)) for x in nearest)).alias("near"), share.alias("share"))
    # A line that a document repeats counts once.
    return placed.where(F.col("share") >= OWN_SHARE).select("row", "near", F.explode("templates").alias("template")) \
        .groupBy("row", "template").agg(F.min("near").alias("near"))


def drop_boilerplate(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number as ``n_dropped``.

    All other lines stay in place and unchanged, empty ones too. Null texts
    stay null. All columns pass through; an ``n_dropped`` column, in any case, is replaced.
    """
    names = [c for c in docs.columns if c.lower() != "n_dropped"]
    key = F.xxhash64("doc_id", "text")  # equal for repeated rows, whose lines are equal too
    rows = docs.select(F.struct(*names).alias("doc"), key.alias("row"), "text")
    dropped = boilerplate_lines(rows, min_documents).groupBy("row").agg(F.collect_set("line").alias("dropped"))
    joined = rows.select("doc", "row").join(dropped, "row", "left").withColumn("lines", F.split("doc.text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    return joined.select(*(text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in names),
                         F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that recur across documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_boilerplate(docs)
