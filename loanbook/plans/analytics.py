"""Report, rule and servicing jobs over a folder of portfolio tables.

Each job reads only the tables it needs with their declared schemas; column
pruning and filter pushdown reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import approx, history, people, periods, reports, returns, risk, rules, sampling, servicing
from loanbook.operators.rows import bureau_as_of, distinct_rows
from loanbook.plans.portfolio import LOADED_TABLES, transform_portfolio
from loanbook.session import run_dir
from loanbook.sources import read_portfolio, read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Portfolio reports.

def default_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_segment(_t(spark, root, "loans"), _t(spark, root, "applicants"))


def credit_band_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.credit_band_analysis(_t(spark, root, "loans"), _t(spark, root, "credit_bureau"))


def officer_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.officer_performance(_t(spark, root, "loans"), _t(spark, root, "loan_officer"))


def repayment_behavior(spark: SparkSession, root: str) -> DataFrame:
    return reports.repayment_behavior(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def rolling_default_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_default_trend(_t(spark, root, "loans"))


def high_risk_applicants(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_risk_applicants(_t(spark, root, "applicants"), _t(spark, root, "credit_bureau"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_row_counts(read_portfolio(spark, root, LOADED_TABLES), LOADED_TABLES)


def portfolio_default_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_default_rate(_t(spark, root, "loans"))


def loan_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_preview(_t(spark, root, "loans"), _t(spark, root, "applicants"))


def default_rate_by_loan_sequence(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_loan_sequence(_t(spark, root, "loans"))


def default_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.default_rate_by_region(_t(spark, root, "loans"), _t(spark, root, "loan_officer"))


def applicant_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.applicant_exposure(_t(spark, root, "loans"), _t(spark, root, "applicants"))


def approval_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return reports.approval_turnaround(_t(spark, root, "loans"))


def affordability_by_band(spark: SparkSession, root: str) -> DataFrame:
    enriched = transform_portfolio(read_portfolio(spark, root, LOADED_TABLES)).enriched_loans
    return reports.affordability_by_band(enriched)


def credit_score_gap_by_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.credit_score_gap_by_band(_t(spark, root, "applicants"), _t(spark, root, "credit_bureau"))


def expected_loss_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.expected_loss_by_segment(
        _t(spark, root, "loans"), _t(spark, root, "applicants"), _t(spark, root, "credit_bureau")
    )


def officer_book_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.officer_book_concentration(_t(spark, root, "loans"), _t(spark, root, "loan_officer"))


def pricing_exceptions_by_officer(spark: SparkSession, root: str) -> DataFrame:
    return reports.pricing_exceptions_by_officer(
        _t(spark, root, "loans"), _t(spark, root, "credit_bureau"), _t(spark, root, "loan_officer")
    )


# Lending rules.

def default_probability(spark: SparkSession, root: str) -> DataFrame:
    return rules.default_probability(
        distinct_rows(_t(spark, root, "loans"), "loan_id"),
        _t(spark, root, "applicants"),
        _t(spark, root, "credit_bureau"),
    )


def rate_range_check(spark: SparkSession, root: str) -> DataFrame:
    return rules.rate_range_check(distinct_rows(_t(spark, root, "loans"), "loan_id"), _t(spark, root, "credit_bureau"))


def expected_credit_score(spark: SparkSession, root: str) -> DataFrame:
    return rules.expected_credit_score(_t(spark, root, "applicants"), _t(spark, root, "credit_bureau"))


def amount_range_check(spark: SparkSession, root: str) -> DataFrame:
    return rules.amount_range_check(distinct_rows(_t(spark, root, "loans"), "loan_id"), _t(spark, root, "applicants"))


def repayment_schedule(spark: SparkSession, root: str) -> DataFrame:
    return rules.repayment_schedule(distinct_rows(_t(spark, root, "loans"), "loan_id"))


def bureau_as_of_application(spark: SparkSession, root: str) -> DataFrame:
    return bureau_as_of(distinct_rows(_t(spark, root, "loans"), "loan_id"), _t(spark, root, "credit_bureau"))


# Servicing.

def outstanding_principal(spark: SparkSession, root: str) -> DataFrame:
    return servicing.outstanding_principal(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def delinquency_status(spark: SparkSession, root: str) -> DataFrame:
    return servicing.delinquency_status(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def collections_queue(spark: SparkSession, root: str) -> DataFrame:
    return servicing.collections_queue(
        _t(spark, root, "loans"), _t(spark, root, "repayments"), _t(spark, root, "applicants")
    )


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    return servicing.monthly_collections(_t(spark, root, "repayments"), _t(spark, root, "loans"))


def vintage_missed_curve(spark: SparkSession, root: str) -> DataFrame:
    return servicing.vintage_missed_curve(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def early_payment_default(spark: SparkSession, root: str) -> DataFrame:
    return servicing.early_payment_default(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def first_missed_instalment(spark: SparkSession, root: str) -> DataFrame:
    return servicing.first_missed_instalment(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    return servicing.roll_rate_matrix(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def portfolio_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return servicing.portfolio_at_risk(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    return servicing.payment_allocation(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def borrower_history_at_application(spark: SparkSession, root: str) -> DataFrame:
    return history.borrower_history_at_application(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def schedule_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return servicing.schedule_reconciliation(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def amortization_schedule(spark: SparkSession, root: str) -> DataFrame:
    return servicing.amortization_schedule(_t(spark, root, "loans"))


def projected_defaults(spark: SparkSession, root: str) -> DataFrame:
    return servicing.projected_defaults(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def realised_yield(spark: SparkSession, root: str) -> DataFrame:
    return returns.realised_yield(_t(spark, root, "loans"), _t(spark, root, "repayments"))


# Risk of the whole book.

def time_to_default(spark: SparkSession, root: str) -> DataFrame:
    return risk.time_to_default(_t(spark, root, "loans"), _t(spark, root, "repayments"))


def portfolio_loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    return risk.portfolio_loss_distribution(_t(spark, root, "loans"), _t(spark, root, "applicants"), _t(spark, root, "credit_bureau"))


def learned_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return risk.learned_score_bands(_t(spark, root, "loans"), _t(spark, root, "credit_bureau"))


# People and periods.

def duplicate_applicants(spark: SparkSession, root: str) -> DataFrame:
    return people.duplicate_applicants(_t(spark, root, "registrations"))


def borrowers_in_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of all months, stored in a fresh folder, and every period answered from them."""
    stored = run_dir(spark, "month_summaries")
    periods.store_summaries(_t(spark, root, "loans"), stored)
    return periods.any_period(spark, stored)


# Distributions and sampling.

def approx_income_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_income_quantiles(_t(spark, root, "applicants"))


def approx_distinct_borrowers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_borrowers_by_month(_t(spark, root, "loans"))


def approx_days_late_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.days_late_quantiles(_t(spark, root, "repayments"), _t(spark, root, "loans"))


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return sampling.audit_sample(_t(spark, root, "loans"))
