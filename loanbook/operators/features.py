"""Affordability and risk features of applicants and loans.

Features are doubles rounded half to even, like NumPy. A later feature reads
the rounded value of an earlier one (the risk score uses the rounded debt-
and loan-to-income ratios). A zero divisor or a NULL input gives NULL.

The bureau join does not look at pull dates: an applicant with two pulls
gives two enriched rows, and each of their loans joins both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import credit_band_feature, income_band_closed, np_round


def _ratio(num: str | Column, den: str | Column) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def dti_ratio(df: DataFrame) -> DataFrame:
    """Debt-to-income ratio, 4 places."""
    return df.withColumn("dti_ratio", np_round(_ratio("total_existing_debt", "annual_income"), 4))


def credit_band(df: DataFrame) -> DataFrame:
    """Credit score band on right-closed intervals; NULL outside 300-900."""
    return df.withColumn("credit_band", credit_band_feature("credit_score"))


def income_band(df: DataFrame) -> DataFrame:
    """Income band on right-closed lakh intervals; NULL for no or non-positive income."""
    return df.withColumn("income_band", income_band_closed("annual_income"))


def lti_ratio(df: DataFrame) -> DataFrame:
    """Loan-to-income ratio, 4 places."""
    return df.withColumn("lti_ratio", np_round(_ratio("loan_amount", "annual_income"), 4))


def emi(principal: Column, annual_rate_pct: Column, months: Column) -> Column:
    """Equated monthly instalment P·r·(1+r)^n / ((1+r)^n − 1), unrounded double."""
    r = annual_rate_pct.cast("double") / 100 / 12
    growth = F.pow(r + 1, months.cast("double"))
    return F.try_divide(principal.cast("double") * r * growth, growth - 1)


def estimated_emi(df: DataFrame) -> DataFrame:
    """Monthly instalment from amount, annual rate and tenure, 2 places."""
    value = emi(F.col("loan_amount"), F.col("interest_rate"), F.col("tenure_months"))
    return df.withColumn("estimated_emi", np_round(value, 2))


def emi_to_income_ratio(df: DataFrame) -> DataFrame:
    """Rounded instalment over monthly income, 4 places."""
    monthly = F.col("annual_income").cast("double") / 12
    return df.withColumn(
        "emi_to_income_ratio", np_round(F.try_divide(F.col("estimated_emi"), monthly), 4)
    )


def rule_based_risk_score(df: DataFrame) -> DataFrame:
    """(900 − score)·0.4 + dti·100·0.3 + lti·100·0.2 + missed·10·0.1, 2 places."""
    score = (
        (F.lit(900) - F.col("credit_score")) * 0.4
        + F.col("dti_ratio") * 100 * 0.3
        + F.col("lti_ratio") * 100 * 0.2
        + F.col("missed_payments_count") * 10 * 0.1
    )
    return df.withColumn("rule_based_risk_score", np_round(score, 2))


def enrich_applicants(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Applicants joined with their bureau pulls, plus DTI, credit and income bands.

    One row per (applicant, pull) pair; applicants without a pull drop out.
    """
    bureau_cols = [c for c in bureau.columns if c != "applicant_id"]
    joined = applicants.join(bureau, "applicant_id").select(
        *applicants.columns, *bureau_cols
    )
    return income_band(credit_band(dti_ratio(joined)))


LOAN_FEATURE_INPUTS = [
    "annual_income",
    "dti_ratio",
    "credit_score",
    "credit_band",
    "income_band",
    "missed_payments_count",
    "bankruptcies",
]


def enrich_loans(loans: DataFrame, enriched_applicants: DataFrame) -> DataFrame:
    """Loans joined with their applicant's enriched rows, plus LTI, EMI and risk."""
    side = enriched_applicants.select("applicant_id", *LOAN_FEATURE_INPUTS)
    joined = loans.join(side, "applicant_id").select(*loans.columns, *LOAN_FEATURE_INPUTS)
    return rule_based_risk_score(emi_to_income_ratio(estimated_emi(lti_ratio(joined))))
