"""Dense surrogate keys and key high-water marks.

A global ``row_number`` would pull every row into one task. Instead rows are
range-partitioned on the ordering, numbered within each partition, and each
partition's numbers are shifted by the row counts of the partitions before
it. Only one count per partition travels to the join, so that side is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir


def key_high_water(df: DataFrame, key: str) -> DataFrame:
    """One row, ``high_water``: the largest ``key`` in ``df``, 0 when empty."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("high_water"))


def key_high_waters(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, high_water) for every table given, by its primary key."""
    from functools import reduce

    from loanbook.schema import KEYS

    frames = [key_high_water(df, KEYS[name]).select(F.lit(name).alias("tbl"), "high_water")
              for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: list[str | Column],
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = start, start+1, ... in ``order_by`` order, without gaps.

    ``order_by`` must order rows totally (end it with a unique column), so a
    recomputation after a lost task gives every row the same key. ``start``
    may be a literal or a one-row column expression built from a scalar
    aggregate, such as a key high-water mark plus one.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    checkpoint_dir(df.sparkSession)
    # Range boundaries come from a sample and differ from one run to the next,
    # so the partitioned rows are kept: counts and keys then see the same
    # partitions. Inside a sorted partition, monotonically_increasing_id is
    # (partition << 33) + row position.
    bucket = F.spark_partition_id()
    numbered = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order).withColumn("_bucket", bucket).withColumn(
        "_pos",
        F.monotonically_increasing_id() - F.shiftleft(bucket.cast("long"), 33) + 1,
    ).checkpoint()
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    start_col = F.lit(start) if isinstance(start, int) else start
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(
        key, (start_col + F.col("_offset") + F.col("_pos") - 1).cast("long")
    ).drop("_bucket", "_pos", "_offset")
