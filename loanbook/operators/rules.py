"""Lending rules: default scorecard, pricing, expected score, sizing, schedule.

The rules are deterministic: where an origination system would draw a rate,
an amount or a payment outcome at random, the rule returns the range the
draw comes from, or its probability. Constants are keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import clip

# Base annual rate in percent by loan type.
BASE_RATE = {"Personal": 12.0, "Home": 8.5, "Auto": 9.5, "Education": 10.0}
# Rate spread (low, high) in points by credit score: below 550, 650, 750; else none.
RATE_SPREADS = ((550, 4.0, 6.0), (650, 2.0, 4.0), (750, 0.5, 2.0))
# Loan size multiplier of annual income by loan type, and the drawn range.
AMOUNT_MULTIPLIER = {"Home": "5.0", "Auto": "1.5", "Personal": "0.8", "Education": "1.2"}
AMOUNT_RANGE = ("0.5", "1.2")

# Default scorecard, in hundredths of probability.
PD_BASE = 5
PD_SCORE_STEPS = ((500, 35), (600, 20), (700, 8))
PD_PER_MISSED = 6
PD_DEBT_STEPS = (("0.5", 12), ("0.3", 5))
PD_LARGE_LOAN = ("0.8", 8)
PD_TENURE_STEPS = ((120, 5), (60, 2))
PD_FLOOR, PD_CAP = 1, 95


def _lookup(mapping: dict, key: Column, dtype: T.DataType) -> Column:
    """Exact-key lookup in a literal map; an unknown key gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(dtype)]
    return F.try_element_at(F.create_map(*pairs), key)


def scorecard_hundredths(
    credit_score: Column,
    missed: Column,
    debt: Column,
    income: Column,
    amount: Column,
    tenure: Column,
) -> Column:
    """Scorecard probability of default in integer hundredths, clipped to [1, 95].

    Debt is compared with max(income, 1) unrounded; every comparison is made
    in exact decimal arithmetic. A term whose input is NULL adds nothing.
    """
    def zero_if_null(c: Column) -> Column:
        return F.coalesce(c, F.lit(0))

    score_term = None
    for bound, pts in PD_SCORE_STEPS:
        cond = credit_score < bound
        score_term = F.when(cond, pts) if score_term is None else score_term.when(cond, pts)
    score_term = score_term.otherwise(0)

    safe_income = F.when(income.isNotNull(), F.greatest(income, F.lit(1).cast("decimal(12,2)")))
    debt_term = None
    for ratio, pts in PD_DEBT_STEPS:
        cond = debt > safe_income * F.lit(ratio).cast("decimal(2,1)")
        debt_term = F.when(cond, pts) if debt_term is None else debt_term.when(cond, pts)
    debt_term = debt_term.otherwise(0)

    share, pts = PD_LARGE_LOAN
    large_term = F.when(amount > income * F.lit(share).cast("decimal(2,1)"), pts).otherwise(0)

    tenure_term = None
    for months, p in PD_TENURE_STEPS:
        cond = tenure >= months
        tenure_term = F.when(cond, p) if tenure_term is None else tenure_term.when(cond, p)
    tenure_term = tenure_term.otherwise(0)

    total = (
        F.lit(PD_BASE)
        + zero_if_null(score_term)
        + zero_if_null(missed * PD_PER_MISSED)
        + zero_if_null(debt_term)
        + zero_if_null(large_term)
        + zero_if_null(tenure_term)
    )
    return clip(total, PD_FLOOR, PD_CAP)


def with_default_probability(df: DataFrame, name: str = "default_probability") -> DataFrame:
    """Add the scorecard probability (double) to rows carrying its six inputs."""
    hundredths = scorecard_hundredths(
        F.col("credit_score"),
        F.col("missed_payments_count"),
        F.col("total_existing_debt"),
        F.col("annual_income"),
        F.col("loan_amount"),
        F.col("tenure_months"),
    )
    return df.withColumn(name, hundredths.cast("double") / 100)


def default_probability(loans: DataFrame, applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Scorecard probability per (loan, bureau pull) of the loan's applicant."""
    joined = (
        loans.select("loan_id", "applicant_id", "loan_amount", "tenure_months")
        .join(applicants.select("applicant_id", "annual_income"), "applicant_id")
        .join(
            bureau.select(
                "applicant_id", "bureau_id", "credit_score", "missed_payments_count", "total_existing_debt"
            ),
            "applicant_id",
        )
    )
    return with_default_probability(joined).select("loan_id", "bureau_id", "default_probability")


def rate_range(loan_type: Column, credit_score: Column) -> tuple[Column, Column]:
    """(rate_min, rate_max) in percent; NULL for an unknown type or NULL score."""
    base = _lookup(BASE_RATE, loan_type, T.DoubleType())
    low = high = None
    for bound, lo, hi in RATE_SPREADS:
        cond = credit_score < bound
        low = F.when(cond, lo) if low is None else low.when(cond, lo)
        high = F.when(cond, hi) if high is None else high.when(cond, hi)
    low = F.when(credit_score.isNotNull(), low.otherwise(0.0))
    high = F.when(credit_score.isNotNull(), high.otherwise(0.0))
    return base + low, base + high


def rate_range_check(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Each (loan, pull): the pricing rule's rate range and whether the rate is in it."""
    joined = loans.select("loan_id", "applicant_id", "loan_type", "interest_rate").join(
        bureau.select("applicant_id", "bureau_id", "credit_score"), "applicant_id"
    )
    rmin, rmax = rate_range(F.col("loan_type"), F.col("credit_score"))
    rate = F.col("interest_rate").cast("double")
    return joined.select(
        "loan_id",
        "bureau_id",
        rmin.alias("rate_min"),
        rmax.alias("rate_max"),
        rate.between(rmin, rmax).alias("rate_in_range"),
    )


# Expected credit score: 650 + income in lakhs·5 − 20·missed − 80·bankruptcies.
EXPECTED_SCORE_BASE = 650
EXPECTED_SCORE_PER_LAKH = 5
EXPECTED_SCORE_PER_MISSED = 20
EXPECTED_SCORE_PER_BANKRUPTCY = 80


def expected_score(income: Column, missed: Column, bankruptcies: Column) -> Column:
    raw = (
        F.lit(EXPECTED_SCORE_BASE)
        + income / F.lit(100_000) * EXPECTED_SCORE_PER_LAKH
        - missed * EXPECTED_SCORE_PER_MISSED
        - bankruptcies * EXPECTED_SCORE_PER_BANKRUPTCY
    )
    return F.floor(clip(raw, 300, 900)).cast("int")


def expected_credit_score(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Each bureau pull: expected score from income and history, and the gap."""
    joined = bureau.select(
        "bureau_id", "applicant_id", "credit_score", "missed_payments_count", "bankruptcies"
    ).join(applicants.select("applicant_id", "annual_income"), "applicant_id")
    exp = expected_score(F.col("annual_income"), F.col("missed_payments_count"), F.col("bankruptcies"))
    return joined.select(
        "bureau_id",
        "applicant_id",
        exp.alias("expected_score"),
        (F.col("credit_score") - exp).cast("int").alias("score_gap"),
    )


def amount_range_check(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Each loan: the sizing rule's amount range and whether the amount is in it."""
    joined = loans.select("loan_id", "applicant_id", "loan_type", "loan_amount").join(
        applicants.select("applicant_id", "annual_income"), "applicant_id"
    )
    mult = _lookup(AMOUNT_MULTIPLIER, F.col("loan_type"), T.DecimalType(3, 1))
    lo, hi = (F.lit(x).cast("decimal(3,1)") for x in AMOUNT_RANGE)
    dec14 = T.DecimalType(14, 2)
    amin = F.round(F.col("annual_income") * mult * lo, 2).cast(dec14)
    amax = F.round(F.col("annual_income") * mult * hi, 2).cast(dec14)
    return joined.select(
        "loan_id",
        amin.alias("amount_min"),
        amax.alias("amount_max"),
        F.col("loan_amount").between(amin, amax).alias("amount_in_range"),
    )


# Instalments fall due every 30 days from application; a defaulting loan stops
# paying after the first 40% of its tenure.
INSTALMENT_DAYS = 30
DEFAULT_CUTOFF_SHARE = (2, 5)


def repayment_schedule(loans: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Contractual instalments of every loan that was not denied.

    Keeps loans whose status is not exactly 'Denied' (a NULL status stays),
    with tenure of at least one month and a known amount. With ``as_of``, the
    sequence stops at the last instalment due by then, so rows past it are
    never generated.
    """
    keep = (
        (F.col("loan_status").isNull() | (F.col("loan_status") != "Denied"))
        & (F.col("tenure_months") >= 1)
        & F.col("loan_amount").isNotNull()
    )
    last = F.col("tenure_months")
    if as_of is not None:
        due_by = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("application_date")) / INSTALMENT_DAYS)
        last = F.least(last, due_by.cast("int"))
    num, den = DEFAULT_CUTOFF_SHARE
    cutoff = F.floor(F.col("tenure_months") * num / den)
    rows = (
        loans.filter(keep & (last >= 1))
        .select(
            "loan_id",
            "loan_amount",
            "tenure_months",
            "application_date",
            "default_flag",
            F.explode(F.sequence(F.lit(1), last)).alias("instalment"),
        )
    )
    return rows.select(
        "loan_id",
        F.col("instalment").cast("int").alias("instalment"),
        F.date_add("application_date", F.col("instalment") * INSTALMENT_DAYS).alias("due_date"),
        F.round(F.col("loan_amount") / F.col("tenure_months"), 2).cast("decimal(12,2)").alias("amount_due"),
        (F.coalesce(F.col("default_flag"), F.lit(False)) & (F.col("instalment") > cutoff)).alias("past_default_cutoff"),
    )
