"""Append a batch of loans to a book, with dense keys after the book's highest key.

The book is a Parquet table of loans with one extra column,
``source_loan_id``: the id a row had in its feed (NULL for rows that were
keyed at origin). Each batch is a folder of the book, named by its first new
key and published whole, so a stopped append leaves nothing behind. Appending
is idempotent: batch rows whose source id is already in the book are skipped,
and the high-water mark is read from the book itself, so a rerun assigns no
key twice, leaves no gap and appends no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schema import SCHEMAS
from loanbook.sources import assign_keys, key_high_water, path_exists, write_once

BOOK_SCHEMA = T.StructType(SCHEMAS["loans"].fields + [T.StructField("source_loan_id", T.LongType(), True)])


def write_book(loans: DataFrame, target: str) -> None:
    """Start a book at ``target`` from loans keyed at origin."""
    write_once(loans.withColumn("source_loan_id", F.lit(None).cast("long")).select(*BOOK_SCHEMA.names), f"{target}/first_key=0")


def read_book(spark, target: str) -> DataFrame:
    return spark.read.schema(BOOK_SCHEMA).parquet(target).select(*BOOK_SCHEMA.names)


def append_loans(batch: DataFrame, target: str) -> DataFrame:
    """Append ``batch`` (loans rows, ids taken as source ids) to the book at ``target``.

    New keys are H + 1, H + 2, ... in order of application_date, then source
    id, where H is the book's largest loan_id. Returns the batch's key map:
    (source_loan_id, loan_id, application_date).
    """
    spark = batch.sparkSession
    incoming = batch.withColumnRenamed("loan_id", "source_loan_id")
    if path_exists(spark, target):
        book = read_book(spark, target)
        done = book.filter(F.col("source_loan_id").isNotNull()).select("source_loan_id")
        fresh = incoming.join(done, "source_loan_id", "left_anti")
        high = int(key_high_water(book, "loan_id").first()["high_water"])
    else:
        fresh, high = incoming, 0
    if not fresh.isEmpty():
        keyed = assign_keys(fresh, "loan_id", ["application_date", "source_loan_id"], start=high + 1)
        write_once(keyed.select(*BOOK_SCHEMA.names), f"{target}/first_key={high + 1}")
    ids = batch.select(F.col("loan_id").alias("source_loan_id"))
    return (
        read_book(spark, target)
        .join(ids, "source_loan_id", "left_semi")
        .select("source_loan_id", "loan_id", "application_date")
    )
