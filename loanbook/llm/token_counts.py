"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A batch holds inserted, deleted and revised documents. Their signed differences
are summed by group and published as one small table named after the batch.
A batch that was published before is skipped, so it can be sent again after any
failure. Totals are the sum over all batches; no document is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources import path_exists, write_once

GROUPS = ["source", "lang", "tokenizer"]
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def differences(changes: DataFrame) -> DataFrame:
    """Signed sums of (change, source, lang, tokenizer, tokens, old_tokens) by group.

    ``insert`` adds a document and its tokens, ``delete`` takes them away, and
    ``revise`` replaces ``old_tokens`` by ``tokens``. Other kinds, or none, are
    an error. Missing counts are 0; missing group values form groups of their
    own.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0) \
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    tokens, old = F.coalesce("tokens", F.lit(0)).cast("long"), F.coalesce("old_tokens", F.lit(0)).cast("long")
    return changes.select(*GROUPS, sign.cast("long").alias("documents"), F.when(sign == 0, tokens - old).otherwise(sign * tokens).alias("tokens")) \
        .groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def apply_batch(changes: DataFrame, target: str, batch: str) -> None:
    """Add a batch of changes to the totals at ``target``, once for each ``batch`` name."""
    write_once(differences(changes).coalesce(1), f"{target}/batch={batch}")  # one row for each group


def totals(spark: SparkSession, target: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) after all published batches; groups without documents are left out."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], _SCHEMA).drop("batch")
    return spark.read.schema(_SCHEMA).parquet(target).groupBy(*GROUPS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
