"""Reports, features and rules on the five-loan portfolio, with hand-worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.operators import features, reports, rules
from portfolio_fixture import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_default_rate_by_segment(t):
    got = rows(reports.default_rate_by_segment(t["loans"], t["applicants"]))
    assert got == [
        ("Personal", "< 3L", 1, 1, 100.0, 200000.0),
        ("Personal", "3L-6L", 2, 1, 50.0, 170000.0),
        ("Auto", "6L-10L", 1, 0, 0.0, 900000.0),
        ("Home", "6L-10L", 1, 0, 0.0, 3000000.0),
    ]


def test_credit_band_analysis(t):
    got = rows(reports.credit_band_analysis(t["loans"], t["credit_bureau"]))
    assert got == [
        ("1. Very Poor (< 500)", 2, 1, 50.0, 14.0, 1, 50.0),
        ("2. Poor (500-599)", 1, 1, 100.0, 15.0, 2, 100.0),
        ("5. Excellent (750+)", 2, 0, 0.0, 9.0, 2, 100.0),
    ]


def test_officer_performance(t):
    got = rows(reports.officer_performance(t["loans"], t["loan_officer"]))
    assert got == [
        ("Asha Rao", "North", 2, 1, 50.0, 1620000.0, 10.25, 1),
        ("Dev Iyer", "North", 2, 1, 50.0, 550000.0, 12.25, 1),
    ]


def test_repayment_behavior_rounds_the_tie_up(t):
    got = rows(reports.repayment_behavior(t["loans"], t["repayments"]))
    assert got == [
        ("Home", False, 1, 2.0, 2.0, 0.0, 0.0, 0.0),
        ("Personal", True, 2, 2.5, 1.0, 0.5, 1.0, 41.67),
    ]


def test_rolling_default_trend(t):
    got = rows(reports.rolling_default_trend(t["loans"]))
    assert got == [
        (dt.date(2021, 1, 1), 2, 1, 50.0, 50.0),
        (dt.date(2021, 2, 1), 1, 1, 100.0, 75.0),
        (dt.date(2021, 5, 1), 1, 0, 0.0, 50.0),
        (dt.date(2021, 6, 1), 1, 0, 0.0, 33.33),
    ]


def test_high_risk_applicants(t):
    got = reports.high_risk_applicants(t["applicants"], t["credit_bureau"]).collect()
    assert [(r.applicant_id, r.total_risk_flags, r.risk_tier, r.overall_risk_rank) for r in got] == [
        (3, 4, "Very High", 1),
        (1, 3, "High", 2),
        (2, 0, "Low", 3),
    ]


def test_row_counts_and_default_rate(t):
    counts = dict(rows(reports.table_row_counts(t, list(t))))
    assert counts == {"loan_officer": 3, "applicants": 3, "credit_bureau": 3, "loans": 5, "repayments": 7}
    assert rows(reports.portfolio_default_rate(t["loans"])) == [(5, 2, 40.0)]


def test_loan_features(t):
    enriched = features.enrich_loans(t["loans"], features.enrich_applicants(t["applicants"], t["credit_bureau"]))
    got = {
        r.loan_id: (r.dti_ratio, r.credit_band, r.income_band, r.lti_ratio, r.estimated_emi,
                    r.emi_to_income_ratio, r.rule_based_risk_score)
        for r in enriched.collect()
    }
    assert got[1] == (0.4, "Very Poor", "< 3L", 0.8, 21323.71, 0.8529, 191.40)
    assert got[2] == (0.1, "Excellent", "3L-6L", 5.0, 37195.71, 0.7439, 163.00)
    assert got[3] == (0.5, "Poor", "< 3L", 0.8, 9697.33, 0.4655, 174.00)
    assert got[4] == (0.1, "Excellent", "3L-6L", 1.5, 18901.68, 0.3780, 93.00)
    assert got[5] == (0.4, "Very Poor", "< 3L", 0.3333, 9073.09, 0.3629, 182.07)


def test_rules(t):
    pd_ = dict((r.loan_id, r.default_probability)
               for r in rules.default_probability(t["loans"], t["applicants"], t["credit_bureau"]).collect())
    assert pd_ == {1: 0.63, 2: 0.18, 3: 0.48, 4: 0.15, 5: 0.63}
    rr = {r.loan_id: (r.rate_min, r.rate_max) for r in rules.rate_range_check(t["loans"], t["credit_bureau"]).collect()}
    assert rr == {1: (16.0, 18.0), 2: (8.5, 8.5), 3: (14.0, 16.0), 4: (9.5, 9.5), 5: (16.0, 18.0)}
    es = {r.applicant_id: r.expected_score
          for r in rules.expected_credit_score(t["applicants"], t["credit_bureau"]).collect()}
    assert es == {1: 525, 2: 680, 3: 602}


def test_repayment_schedule(t):
    sched = rules.repayment_schedule(t["loans"])
    assert sched.count() == 216
    first = sched.filter("loan_id = 1").orderBy("instalment").collect()
    assert len(first) == 12
    assert first[0].due_date == dt.date(2021, 2, 9)
    assert all(r.amount_due == Decimal("20000.00") for r in first)
    assert [r.instalment for r in first if r.past_default_cutoff] == list(range(5, 13))
    to_date = rules.repayment_schedule(t["loans"], as_of=dt.date(2021, 3, 1))
    assert to_date.filter("loan_id = 1").count() == 1


def test_officer_book_concentration(t):
    got = {r.region: r for r in reports.officer_book_concentration(t["loans"], t["loan_officer"]).collect()}
    assert set(got) == {"North"}
    north = got["North"]
    assert (north.officers, north.approved_loans) == (2, 4)
    assert north.approved_amount == Decimal("4340000.00")
    assert north.top_share_pct == 100.0
    shares = [3240000 / 4340000, 1100000 / 4340000]
    assert north.hhi == round(sum(x * x for x in shares), 4)
