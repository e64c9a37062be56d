"""Deliveries from other systems merged into the loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.schema import SCHEMAS
from loanbook.sources import apply_defaults, conform_schema, write_once
from loanbook.sources.writers import committed

LOAN_COLUMNS = SCHEMAS["loans"].names


class MissingColumnsError(ValueError):
    """A delivery lacks columns that have no declared default."""


def in_table_layout(delivery: DataFrame, table: str) -> DataFrame:
    """A delivery in the table's columns and types.

    Columns it lacks get their declared default, columns the table does not
    know are dropped, and a NULL it carries stays NULL. A delivery that lacks a
    column without a default is refused.
    """
    filled = apply_defaults(delivery, table)
    missing = [c for c in SCHEMAS[table].names if c not in filled.columns]
    if missing:
        raise MissingColumnsError(f"delivery for {table} lacks {', '.join(missing)}")
    return conform_schema(filled, table)


def merge_bureau_deliveries(deliveries: list[DataFrame], target: str) -> DataFrame:
    """Write bureau deliveries of any layout as one table at ``target`` and return it.

    All layouts are checked before the first row is written.
    """
    merged = reduce(DataFrame.unionByName, [in_table_layout(d, "credit_bureau") for d in deliveries])
    write_once(merged, target)
    return merged.sparkSession.read.schema(SCHEMAS["credit_bureau"]).parquet(target)


def merge_loans(book: DataFrame, delivery: DataFrame) -> DataFrame:
    """The book after a delivery, with ``change``: inserted, updated or unchanged.

    Both sides hold one row per loan_id. A delivered loan replaces the whole
    row of the book, NULLs included.
    """
    old = book.select("loan_id", F.struct(*LOAN_COLUMNS).alias("_old"))
    new = delivery.select("loan_id", F.struct(*LOAN_COLUMNS).alias("_new"))
    kept = F.coalesce("_new", "_old")
    change = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old")), "updated")
        .otherwise("unchanged")
    )
    return old.join(new, "loan_id", "full").select(kept.alias("_row"), change.alias("change")).select("_row.*", "change")


def _latest(spark: SparkSession, target: str) -> int:
    """Number of the newest finished version of the book at ``target``; 0 if there is none."""
    version = 0
    while committed(spark, f"{target}/version={version + 1}"):
        version += 1
    return version


def read_loan_book(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of the book at ``target``; no rows if there is none."""
    version = _latest(spark, target)
    if not version:
        return spark.createDataFrame([], SCHEMAS["loans"])
    return spark.read.schema(SCHEMAS["loans"]).parquet(f"{target}/version={version}")


def upsert_loans(delivery: DataFrame, target: str) -> DataFrame:
    """Merge a delivery into the book at ``target``; return the merged rows with their ``change``.

    The merged book is published as a new version by one rename, so readers see
    the old book or the new one. A delivery that changes nothing adds no version.
    """
    spark = delivery.sparkSession
    merged = merge_loans(read_loan_book(spark, target), delivery)
    if merged.where("change != 'unchanged'").isEmpty():
        return merged
    path = f"{target}/version={_latest(spark, target) + 1}"
    write_once(merged, path)
    return spark.read.parquet(path)
