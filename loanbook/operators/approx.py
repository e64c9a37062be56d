"""Approximate and distribution statistics over the portfolio.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
which aggregate partially on every partition, so no group is ever gathered
in one task. Days late take an exact route instead: a day count has a small
domain, so a histogram per (loan type, day) is tiny and gives exact ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import first_of_month
from loanbook.operators.rows import distinct_rows

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_income_quantiles(applicants: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Income quartiles and 90th percentile by employment type (values present in the group)."""
    qs = F.percentile_approx("annual_income", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = applicants.filter(F.col("annual_income").isNotNull()).groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("_q")
    )
    return g.select(
        "employment_type",
        "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_distinct_borrowers_by_month(loans: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Applications and approximate distinct applicants per application month (HyperLogLog++)."""
    return loans.groupBy(first_of_month("application_date").alias("loan_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.approx_count_distinct("applicant_id", rsd).alias("borrowers"),
    )


def days_late_quantiles(repayments: DataFrame, loans: DataFrame,
                        quantiles: tuple[tuple[str, float], ...] = (("p50", 0.5), ("p90", 0.9))) -> DataFrame:
    """Median and 90th percentile of days from due date to payment, by loan type.

    Repayments are first counted per (loan, days late), which folds a loan
    with very many rows into a few rows before the join with loans; the
    per-type histograms then give each quantile as the value at rank
    ``ceil(q·n)``.
    """
    days = F.datediff("paid_date", "due_date")
    per_loan = (
        distinct_rows(repayments, "repayment_id")
        .filter(F.col("paid_date").isNotNull())
        .groupBy("loan_id", days.alias("days_late"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    types = distinct_rows(loans, "loan_id").select("loan_id", "loan_type")
    hist = per_loan.join(types, "loan_id").groupBy("loan_type", "days_late").agg(F.sum("_c").alias("_c"))
    w = Window.partitionBy("loan_type").orderBy("days_late")
    cum = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy("loan_type"))
    )
    picks = []
    for name, q in quantiles:
        target = F.greatest(F.ceil(F.col("_n") * q), F.lit(1))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.max(F.when(hit, F.col("days_late"))).cast("int").alias(name))
    return cum.groupBy("loan_type").agg(F.max("_n").cast("long").alias("n"), *picks)
