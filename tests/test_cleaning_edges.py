"""Cleaners and shared expressions on dirty and boundary inputs.

The names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.functions import half_up_quotient, np_round, tidy_text
from loanbook.operators import cleaning, reports, rules
from portfolio_fixture import frame


def test_title_case_matches_python_on_names(spark):
    names = ["  d'souza-rao ", "\tDR.a.k. iyer\n", "3rd ave", " mary-ANN o'neil　", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "s string").select(tidy_text("s")).collect()]
    assert got == ["D'Souza-Rao", "Dr.A.K. Iyer", "3Rd Ave", "Mary-Ann O'Neil", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ -'.3\t", min_size=0, max_size=12), min_size=1, max_size=20))
def test_title_case_property(spark, words):
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "s string").select(tidy_text("s")).collect()]
    assert got == [w.strip().title() for w in words]


def test_clean_applicants_clips_and_keeps_null(spark):
    df = frame(spark, "applicants", [
        {"applicant_id": 1, "annual_income": D("-5.00"), "age": 17},
        {"applicant_id": 2, "annual_income": D("20000000.00"), "age": 76},
        {"applicant_id": 3, "annual_income": None, "age": None},
    ])
    got = {r.applicant_id: (r.annual_income, r.age) for r in cleaning.clean_applicants(df).collect()}
    assert got == {1: (D("150000.00"), 18), 2: (D("10000000.00"), 75), 3: (None, None)}


def test_clean_bureau_and_loans(spark):
    bureau = frame(spark, "credit_bureau", [
        {"bureau_id": 1, "applicant_id": 1, "credit_score": 299, "total_existing_debt": D("-1.00"),
         "missed_payments_count": -1, "bankruptcies": -2},
        {"bureau_id": 2, "applicant_id": 1, "credit_score": 901, "total_existing_debt": None,
         "missed_payments_count": 0, "bankruptcies": 0},
    ])
    got = {r.bureau_id: (r.credit_score, r.total_existing_debt, r.missed_payments_count, r.bankruptcies)
           for r in cleaning.clean_bureau(bureau).collect()}
    assert got == {1: (300, D("0.00"), 0, 0), 2: (900, None, 0, 0)}
    loans = frame(spark, "loans", [
        {"loan_id": 1, "loan_status": " Denied ", "approval_date": dt.date(2021, 1, 1),
         "loan_amount": D("500.00"), "interest_rate": D("31.00")},
        {"loan_id": 2, "loan_status": "closed", "approval_date": dt.date(2021, 1, 1),
         "loan_amount": D("50000.00"), "interest_rate": D("2.50")},
    ])
    got = {r.loan_id: (r.loan_status, r.approval_date, r.loan_amount, r.interest_rate)
           for r in cleaning.clean_loans(loans).collect()}
    assert got == {
        1: ("Denied", None, D("10000.00"), D("30.00")),
        2: ("closed", dt.date(2021, 1, 1), D("50000.00"), D("5.00")),
    }


def test_clean_repayments_only_exact_missed(spark):
    df = frame(spark, "repayments", [
        {"repayment_id": 1, "payment_status": "Missed", "amount_paid": D("50.00"), "paid_date": dt.date(2021, 1, 1)},
        {"repayment_id": 2, "payment_status": " Missed", "amount_paid": D("50.00"), "paid_date": dt.date(2021, 1, 1)},
        {"repayment_id": 3, "payment_status": "Paid", "amount_paid": D("-3.00"), "amount_due": D("-1.00")},
    ])
    got = {r.repayment_id: (r.amount_paid, r.paid_date, r.amount_due) for r in cleaning.clean_repayments(df).collect()}
    assert got[1] == (D("0.00"), None, D("1000.00"))
    assert got[2] == (D("50.00"), dt.date(2021, 1, 1), D("1000.00"))
    assert got[3][0] == D("0.00") and got[3][2] == D("0.00")


def test_cleaners_are_idempotent(spark, sf_small):
    from loanbook.sources import read_portfolio

    t = read_portfolio(spark, sf_small, cleaning.CLEANERS)
    for name, clean in cleaning.CLEANERS.items():
        once = clean(t[name])
        assert once.count() == t[name].count()
        assert once.exceptAll(clean(once)).count() == 0


def test_rounding_half_up_and_numpy(spark):
    df = spark.createDataFrame([(5, 11), (1, 8), (-1, 8), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(half_up_quotient(F.col("n") * 100, "d", 2)).collect()]
    assert got == [45.45, 12.5, -12.5, 66.67]
    vals = [0.125, 1.015, 2.675, 0.5, 1.5, -2.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(np_round("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_np_round_property(spark, vals):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(np_round("x", 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in vals]


def test_empty_and_no_default_portfolios(spark):
    empty = frame(spark, "loans", [])
    assert [tuple(r) for r in reports.portfolio_default_rate(empty).collect()] == [(0, None, None)]
    loans = frame(spark, "loans", [
        {"loan_id": i, "applicant_id": 1, "default_flag": False, "interest_rate": D("10.00"),
         "application_date": dt.date(2021, 1, 1)} for i in range(3)
    ])
    bureau = frame(spark, "credit_bureau", [{"bureau_id": 1, "applicant_id": 1, "credit_score": 700}])
    got = reports.credit_band_analysis(loans, bureau).collect()
    assert got[0].cumulative_default_pct is None


def test_five_of_eleven(spark):
    loans = frame(spark, "loans", [
        {"loan_id": i, "applicant_id": 1, "default_flag": i < 5, "application_date": dt.date(2021, 1, 1)}
        for i in range(11)
    ])
    assert reports.portfolio_default_rate(loans).first().default_rate_pct == 45.45


def test_null_status_dropped_by_officer_report_kept_by_schedule(spark):
    loans = frame(spark, "loans", [
        {"loan_id": 1, "applicant_id": 1, "officer_id": 1, "loan_status": None, "default_flag": False,
         "loan_amount": D("12000.00"), "interest_rate": D("10.00"), "tenure_months": 12,
         "application_date": dt.date(2021, 1, 1)},
    ])
    officers = frame(spark, "loan_officer", [{"officer_id": 1, "full_name": "X", "region": "North"}])
    assert reports.officer_performance(loans, officers).count() == 0
    assert rules.repayment_schedule(loans).count() == 12


def test_ties_at_the_cut_keep_lowest_ids_all_rank_one(spark):
    applicants = frame(spark, "applicants", [
        {"applicant_id": i, "annual_income": D("500000.00")} for i in range(1, 61)
    ])
    bureau = frame(spark, "credit_bureau", [
        {"bureau_id": i, "applicant_id": i, "credit_score": 650, "total_existing_debt": D("0.00"),
         "missed_payments_count": 0, "bankruptcies": 0} for i in range(1, 61)
    ])
    got = reports.high_risk_applicants(applicants, bureau).collect()
    assert [r.applicant_id for r in got] == list(range(1, 51))
    assert {r.overall_risk_rank for r in got} == {1}


def test_two_pulls_count_a_loan_twice(spark):
    loans = frame(spark, "loans", [{"loan_id": 1, "applicant_id": 1, "default_flag": True,
                                    "interest_rate": D("10.00"), "application_date": dt.date(2021, 1, 1)}])
    bureau = frame(spark, "credit_bureau", [
        {"bureau_id": 1, "applicant_id": 1, "credit_score": 450},
        {"bureau_id": 2, "applicant_id": 1, "credit_score": 460},
    ])
    assert reports.credit_band_analysis(loans, bureau).first().total_loans == 2
