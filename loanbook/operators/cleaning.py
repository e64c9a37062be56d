"""Cleaners: one projection per table, no row dropped, merged or imputed.

Each cleaner keeps the table's columns and types, keeps NULLs, and is
idempotent: cleaning a cleaned table changes nothing. They are narrow
transformations, so they fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import clip, strip_ws, tidy_text

DEC12 = T.DecimalType(12, 2)
DEC5 = T.DecimalType(5, 2)

# Clipping bounds of the cleaners.
INCOME_FLOOR, INCOME_CAP = 150_000, 10_000_000
AGE_FLOOR, AGE_CAP = 18, 75
SCORE_FLOOR, SCORE_CAP = 300, 900
LOAN_AMOUNT_FLOOR = 10_000
RATE_FLOOR, RATE_CAP = 5, 30


def clean_officers(df: DataFrame) -> DataFrame:
    """Strip and title-case officer name, branch and region."""
    return df.withColumns({c: tidy_text(c) for c in ("full_name", "branch", "region")})


def clean_applicants(df: DataFrame) -> DataFrame:
    """Strip and title-case name, city and state; clip income and age."""
    out = {c: tidy_text(c) for c in ("full_name", "city", "states")}
    out["annual_income"] = clip("annual_income", INCOME_FLOOR, INCOME_CAP, DEC12)
    out["age"] = clip("age", AGE_FLOOR, AGE_CAP, T.IntegerType())
    return df.withColumns(out)


def clean_bureau(df: DataFrame) -> DataFrame:
    """Floor debt and counts at zero; clip the credit score to 300-900."""
    return df.withColumns({
        "total_existing_debt": clip("total_existing_debt", 0, None, DEC12),
        "credit_score": clip("credit_score", SCORE_FLOOR, SCORE_CAP, T.IntegerType()),
        "missed_payments_count": clip("missed_payments_count", 0, None, T.IntegerType()),
        "bankruptcies": clip("bankruptcies", 0, None, T.IntegerType()),
        "existing_loans_count": clip("existing_loans_count", 0, None, T.IntegerType()),
    })


def clean_loans(df: DataFrame) -> DataFrame:
    """Floor the amount, clip the rate, strip the status (case kept).

    A loan whose stripped status is exactly 'Denied' loses its approval date.
    """
    status = strip_ws("loan_status")
    return df.withColumns({
        "loan_amount": clip("loan_amount", LOAN_AMOUNT_FLOOR, None, DEC12),
        "interest_rate": clip("interest_rate", RATE_FLOOR, RATE_CAP, DEC5),
        "loan_status": status,
        "approval_date": F.when(status == "Denied", F.lit(None).cast("date")).otherwise(
            F.col("approval_date")
        ),
    })


def clean_repayments(df: DataFrame) -> DataFrame:
    """Floor both amounts at zero; a row marked exactly 'Missed' paid nothing."""
    missed = F.col("payment_status") == "Missed"
    return df.withColumns({
        "amount_due": clip("amount_due", 0, None, DEC12),
        "amount_paid": F.when(missed, F.lit(0).cast(DEC12)).otherwise(
            clip("amount_paid", 0, None, DEC12)
        ),
        "paid_date": F.when(missed, F.lit(None).cast("date")).otherwise(F.col("paid_date")),
    })


CLEANERS = {
    "loan_officer": clean_officers,
    "applicants": clean_applicants,
    "credit_bureau": clean_bureau,
    "loans": clean_loans,
    "repayments": clean_repayments,
}


def clean_portfolio(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table that has a cleaner; others pass through."""
    return {n: CLEANERS[n](df) if n in CLEANERS else df for n, df in tables.items()}
