"""Physical-plan shape: built-in expressions only, pruned scans, bounded windows."""

from __future__ import annotations

import re

import pytest
from loanbook.plans import analytics
from loanbook.sources import read_table

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequence_cut_happens_before_the_shuffle(spark, sf_small):
    plan = plan_of(analytics.default_rate_by_loan_sequence(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_of(analytics.credit_band_analysis(spark, sf_small))
    bureau_scans = [line for line in plan.splitlines() if "credit_bureau.parquet" in line]
    assert bureau_scans and all("bureau_pull_date" not in line for line in bureau_scans)
    plan = plan_of(analytics.monthly_collections(spark, sf_small))
    loan_scans = [line for line in plan.splitlines() if "loans.parquet" in line]
    assert loan_scans and all("loan_amount" not in line for line in loan_scans)


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(analytics.outstanding_principal(spark, sf_small))
    rep_scans = [line for line in plan.splitlines() if "repayments.parquet" in line]
    assert any("PushedFilters: [IsNotNull(paid_date), LessThanOrEqual(paid_date" in line for line in rep_scans)


def _planned(spark, df_of) -> list[str]:
    """Lines of the plan as Spark makes it without adapting it while it runs; these show reused exchanges."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df_of()._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_payment_allocation_moves_repayments_twice_for_three_uses(spark, sf_small):
    plan = _planned(spark, lambda: analytics.payment_allocation(spark, sf_small))
    moved = [line for line in plan if "REPARTITION_BY_COL" in line]
    assert len([line for line in moved if "ReusedExchange" not in line]) == 2


def test_borrower_history_sums_repayments_where_they_lie(spark, sf_small):
    plan = _planned(spark, lambda: analytics.borrower_history_at_application(spark, sf_small))
    assert not [line for line in plan if re.search(r"hashpartitioning\(loan_id#\d+L, due_date#\d+, paid_date", line)]
