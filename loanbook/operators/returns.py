"""The yearly return that each loan has earned on the money really received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.cleaning import clean_repayments
from loanbook.operators.risk import not_denied
from loanbook.operators.rows import distinct_rows

#: Returns above this yearly factor are not reported.
HIGHEST = 10_000
STEPS = 30
#: Below it a loan has lost practically everything: exp(-40) a year.
LOWEST_LOG = -40.0


def _log_rate(flows: Column, lent: Column) -> Column:
    """log(1 + y) for which ``flows`` (days, amount), discounted by (1 + y) a year, sum to ``lent``.

    The logarithm of the discounted sum falls and is convex in log(1 + y), and
    nearly straight. Newton's steps, from a start that is never above the
    solution, therefore approach it from below without passing it.
    """
    worth = lambda x, by: F.aggregate(flows, F.lit(0.0), lambda s, f: s + by(f) * F.exp(-x * f["days"] / 365))
    paid = F.aggregate(flows, F.lit(0.0), lambda s, f: s + f["amount"])
    mean_days = F.aggregate(flows, F.lit(0.0), lambda s, f: s + f["amount"] * f["days"]) / paid
    start = F.greatest(F.log(paid / lent) * 365 / mean_days, F.lit(LOWEST_LOG))

    def step(x: Column, _: Column) -> Column:
        now, slope = worth(x, lambda f: f["amount"]), worth(x, lambda f: f["amount"] * f["days"] / 365)
        return F.greatest(x + F.log(now / lent) * now / slope, F.lit(LOWEST_LOG))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def realised_yield(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """(loan_id, loan_amount, repaid, yield_pct): the yearly rate that discounts money back to the amount lent.

    ``yield_pct`` is NULL if nothing came back or the rate is beyond ``HIGHEST``.
    """
    book = not_denied(loans).where("loan_amount > 0 and approval_date is not null").select("loan_id", "loan_amount", "approval_date")
    # One row for each loan and day: bounded by the calendar for a loan with very many payments.
    days = clean_repayments(distinct_rows(repayments, "repayment_id")).where("amount_paid > 0 and paid_date is not null") \
        .groupBy("loan_id", "paid_date").agg(F.sum("amount_paid").alias("amount"))
    flow = F.struct(F.datediff("paid_date", "approval_date").cast("double").alias("days"), F.col("amount").cast("double").alias("amount"))
    back = days.join(book.select("loan_id", "approval_date"), "loan_id").where("paid_date > approval_date") \
        .groupBy("loan_id").agg(F.sum("amount").cast("decimal(22,2)").alias("repaid"), F.collect_list(flow).alias("flows"))
    found = book.join(back, "loan_id", "left").withColumn("rate", F.exp(_log_rate(F.col("flows"), F.col("loan_amount").cast("double"))) - 1)
    even, known = F.col("repaid") == F.col("loan_amount"), F.col("repaid").isNotNull() & (F.col("rate") <= HIGHEST)
    return found.select(
        "loan_id", "loan_amount", F.coalesce("repaid", F.lit(0).cast("decimal(22,2)")).alias("repaid"),
        F.when(even, F.lit(0.0)).when(known, F.round(F.col("rate") * 100, 2) + F.lit(0.0)).alias("yield_pct"),
    )
