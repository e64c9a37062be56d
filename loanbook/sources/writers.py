"""Writes that a rerun does not repeat.

Each attempt at a write goes to a hidden folder of its own beside the target
and is published by one rename when it is complete. A target therefore holds
all rows or does not exist, wherever a run was stopped, and a rerun that finds
it skips the write. On an object store without a folder rename, the rename is
a copy; give such a store a table format or a committer of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a finished Spark write sits at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


class PartialOutputError(RuntimeError):
    """A target exists that no finished write published."""


class TargetExistsError(RuntimeError):
    """Something is already at a path that was to be written anew."""


def _publish(spark: SparkSession, attempt: str, path: str) -> None:
    fs, target = _fs_path(spark, path)
    _, source = _fs_path(spark, attempt)
    if not fs.rename(source, target):
        raise PartialOutputError(f"{attempt} could not be moved to {path}")


def _attempt(path: str) -> str:
    return f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"  # readers skip names with an underscore


def write_new(frames: dict[str, DataFrame], path: str, partition_by: list[str] | None = None) -> dict[str, int]:
    """Write every frame to ``path/<name>`` and publish them together; refuse a ``path`` that exists.

    Returns the rows written under each name. The name "" stands for ``path`` itself.
    """
    spark, path = next(iter(frames.values())).sparkSession, path.rstrip("/")
    if path_exists(spark, path):
        raise TargetExistsError(f"{path} exists; name a new folder for this run")
    attempt = _attempt(path)
    for name, df in frames.items():
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{attempt}/{name}".rstrip("/"))
    _publish(spark, attempt, path)
    return {name: spark.read.parquet(f"{path}/{name}".rstrip("/")).count() for name in frames}


def write_once(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` unless a finished write is there.

    For paths that stand for their content, such as a batch or version number.
    Where a second, different write may come, use ``write_new`` or a ``Target``.
    Nothing at ``path`` is ever deleted or added to: if a folder without a
    commit marker is there, the write refuses. Returns the rows at ``path``, read
    back from the committed files (Parquet answers from its footers).
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not committed(spark, path):
        fs, target = _fs_path(spark, path)
        if fs.exists(target):
            raise PartialOutputError(f"{path} exists without a finished write; move it away first")
        attempt = _attempt(path)
        df.write.parquet(attempt)
        _publish(spark, attempt, path)
    return spark.read.parquet(path).count()


JDBC_BATCH_ROWS = 500


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = JDBC_BATCH_ROWS, partitions: int | None = None) -> int:
    """Append ``df`` to a database table over JDBC, ``batch_rows`` rows per batch.

    Each partition writes over its own connection, so ``partitions`` bounds the
    concurrent connections the database sees. Returns the rows appended.
    """
    rows = df.count()
    out = df.repartition(partitions) if partitions else df
    opts = {"batchsize": str(batch_rows), **(properties or {})}
    out.write.mode("append").options(**opts).jdbc(url, table)
    return rows
