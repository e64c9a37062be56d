"""Row-level helpers: exact de-duplication and point-in-time bureau lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUREAU_VALUES = [
    "bureau_id",
    "bureau_pull_date",
    "credit_score",
    "total_existing_debt",
    "missed_payments_count",
    "bankruptcies",
]


def distinct_rows(df: DataFrame, *key: str) -> DataFrame:
    """One copy of each exactly repeated row; NULL equals NULL.

    With ``key`` columns, rows are hash-partitioned on them first. The key is a
    subset of the row, so the de-duplication needs no second shuffle, and a
    later join or aggregate on the same key reuses the partitioning.
    """
    return df.repartition(*key).distinct() if key else df.distinct()


def latest_pull(bureau: DataFrame) -> DataFrame:
    """Each applicant's latest bureau pull: latest date, then largest bureau_id.

    A partial ``max`` of a struct per applicant: map-side combining keeps an
    applicant with very many pulls from loading a single task.
    """
    best = F.max(F.struct("bureau_pull_date", "bureau_id", *BUREAU_VALUES[2:], "applicant_id"))
    return (
        bureau.filter(F.col("applicant_id").isNotNull())
        .groupBy("applicant_id")
        .agg(best.alias("_p"))
        .select("_p.*")
    )


def bureau_as_of(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """For each loan row, the applicant's latest pull dated on or before application.

    ``loans`` must hold one row per ``loan_id``. Pulls after the application
    are filtered in the join condition, then the best qualifying pull per loan
    is kept with a partial ``max`` of a struct ordered by (date, bureau_id).
    Loans without a qualifying pull keep NULL bureau values.
    """
    pulls = bureau.select(
        F.col("applicant_id").alias("_aid"),
        F.struct(*[F.col(c) for c in ["bureau_pull_date", "bureau_id", *BUREAU_VALUES[2:]]]).alias("_p"),
    )
    cond = (loans["applicant_id"] == pulls["_aid"]) & (
        pulls["_p.bureau_pull_date"] <= loans["application_date"]
    )
    joined = loans.select("loan_id", "applicant_id", "application_date").join(pulls, cond, "left")
    best = joined.groupBy("loan_id", "applicant_id", "application_date").agg(F.max("_p").alias("_p"))
    return best.select(
        "loan_id", "applicant_id", "application_date", *[F.col(f"_p.{c}").alias(c) for c in BUREAU_VALUES]
    )
