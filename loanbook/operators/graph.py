"""Connected components of a graph given as a table of edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn the graph into stars whose
centre is the smallest node of each component. The number of edges never
grows, the number of steps is logarithmic, and each step is a partial minimum
per node plus a join that Spark can split where a node has very many edges.

Every step shuffles the edges several times. Each shuffle leaves files for every
task, so the number of tasks follows the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir

ROWS_PER_TASK = 100_000


def sized(df: DataFrame) -> DataFrame:
    """``df``, kept in the checkpoint folder, in about one partition for each ``ROWS_PER_TASK`` rows."""
    kept = df.checkpoint()
    return kept.coalesce(1 + kept.count() // ROWS_PER_TASK)


def _tied_to_least(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges from the neighbours ``v`` of each ``u`` to the smallest of them and ``u``, and (u, that smallest)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u"), least


def _settled(edges: DataFrame) -> bool:
    """Whether every node either is the centre of a star or has one edge, to a centre."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("leaf")), F.struct(F.col("v").alias("node"), F.lit(0).alias("leaf")))).alias("e"))
    return ends.groupBy("e.node").agg(F.sum("e.leaf").alias("leaf"), F.min("e.leaf").alias("centre")) \
        .where("leaf > 1 or (leaf = 1 and centre = 0)").isEmpty()


def components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component) for every node of an edge that joins two different nodes.

    ``component`` is the smallest node that can be reached. Direction, repeats
    and loops do not matter; edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u != v") \
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = sized(edges)
    while not _settled(edges):
        # Large star: only larger neighbours move. Small star: the smaller ones, and the node itself.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        tasks = edges.rdd.getNumPartitions()
        large = _tied_to_least(both)[0].where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        tied, least = _tied_to_least(large)
        edges = sized(tied.select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
                      .unionByName(least.select("u", F.col("m").alias("v")).coalesce(tasks)).where("u != v").distinct())
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
