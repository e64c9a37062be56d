"""Each query against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from loanbook.plans import analytics, portfolio
from loanbook.sql import reference_sql
from loanbook.streaming import payments

SQL = reference_sql()
# Queries that gate on validation; the odd tables carry NULL default flags.
GATED = {"portfolio_transform", "affordability_by_band"}


def test_gate_fails_on_null_default_flags(spark, odd):
    from loanbook.plans.portfolio import PortfolioValidationError

    with pytest.raises(PortfolioValidationError):
        portfolio.portfolio_transform(spark, odd)


def test_sorted_outputs_keep_their_order(spark, sf_medium):
    rates = [r.default_rate_pct for r in analytics.default_rate_by_segment(spark, sf_medium).collect()]
    assert rates == sorted(rates, reverse=True)
    bands = [r.credit_band for r in analytics.credit_band_analysis(spark, sf_medium).collect()]
    assert bands == sorted(bands)
    months = [r.loan_month for r in analytics.rolling_default_trend(spark, sf_medium).collect()]
    assert months == sorted(months)
    ranks = [r.overall_risk_rank for r in analytics.high_risk_applicants(spark, sf_medium).collect()]
    assert ranks == sorted(ranks)


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
              "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}
