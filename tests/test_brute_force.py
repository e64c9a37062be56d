"""Queries without a single SQL answer, checked against brute-force computations,
and a deliberately skewed portfolio built here (made-up rows) run through the
reference SQL."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanbook import streaming
from loanbook.plans import analytics, portfolio
from loanbook.schema import FEEDS
from loanbook.sources import read_portfolio, read_table
from portfolio_fixture import frame


def test_report_suite_writes_each_report(spark, sf_small):
    out = portfolio.report_suite(spark, sf_small).collect()
    t = read_portfolio(spark, sf_small)
    for r in out:
        assert r.rows_written == portfolio.SUITE[r.report](t).count()
    assert len(out) == 6


def test_post_load_check_agrees_with_reports(spark, sf_small):
    rows = portfolio.post_load_check_job(spark, sf_small).collect()
    counts = {r.tbl: r.value for r in rows if r.check == "row_count"}
    assert counts == {r.tbl: float(r.row_count) for r in analytics.table_row_counts(spark, sf_small).collect()}
    assert sum(r.check == "preview" for r in rows) == 10


def test_daily_collections_match_batch_sums(spark, sf_small):
    daily = streaming.stream_daily_collections_job(spark, sf_small).collect()
    reps = read_table(spark, sf_small, "repayments").dropDuplicates(["repayment_id"]).filter("paid_date is not null")
    want = {r.paid_date: (r.n, r.s) for r in reps.groupBy("paid_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_paid").alias("s")).collect()}
    assert len(daily) == len(want)
    for r in daily:
        assert (r.payments, r.collected) == want[r.paid_date]
    last = max(want)
    assert all(r.closed == (r.paid_date < last - dt.timedelta(days=30)) for r in daily)


SKEWED_QUERIES = [
    "default_rate_by_segment", "credit_band_analysis", "officer_performance", "repayment_behavior",
    "default_rate_by_loan_sequence", "applicant_exposure", "collections_queue", "monthly_collections",
    "delinquency_status", "roll_rate_matrix", "schedule_reconciliation", "vintage_missed_curve",
    "duplicate_keys", "orphan_references", "expected_loss_by_segment", "bureau_as_of_application",
    "stream_missed_alerts", "stream_repayment_counts", "early_payment_default",
]


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    """One applicant, one officer and one loan each carry a third of their table."""
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("skewed"))
    officers = [{"officer_id": i, "full_name": f"Officer {i}", "region": ["North", "South"][i % 2]} for i in range(1, 6)]
    applicants = [{"applicant_id": i, "annual_income": D(rng.choice(["250000.00", "450000.00", "900000.00"]))}
                  for i in range(1, 31)]
    bureau = [{"bureau_id": i, "applicant_id": i, "credit_score": rng.randint(300, 900),
               "total_existing_debt": D(rng.randint(0, 400000)), "missed_payments_count": rng.randint(0, 5),
               "bankruptcies": rng.randint(0, 1), "bureau_pull_date": dt.date(2019, 1, 1)} for i in range(1, 31)]
    loans = []
    for i in range(1, 301):
        hot = i % 3 == 0
        loans.append({
            "loan_id": i, "applicant_id": 1 if hot else rng.randint(2, 31), "officer_id": 1 if i % 3 != 1 else rng.randint(2, 6),
            "loan_type": rng.choice(["Personal", "Home", "Auto", "Education"]),
            "loan_amount": D(rng.randint(20000, 900000)), "interest_rate": D("11.50"),
            "tenure_months": rng.choice([12, 24, 36]), "application_date": dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900)),
            "loan_status": rng.choice(["Approved", "Defaulted", "Denied", "Closed", " Denied ", None]),
            "default_flag": rng.random() < 0.3,
        })
    reps = []
    for k in range(1, 1501):
        loan = 3 if k % 3 == 0 else rng.randint(1, 300)
        due = dt.date(2020, 6, 1) + dt.timedelta(days=rng.randint(0, 1400))
        status = rng.choice(["Paid", "Late", "Missed", "missed", "PAID"])
        reps.append({"repayment_id": k, "loan_id": loan, "due_date": due, "payment_status": status,
                     "paid_date": None if "issed" in status else due + dt.timedelta(days=rng.choice([0, 15, 400])),
                     "amount_due": D(rng.randint(100, 5000)), "amount_paid": D(rng.randint(0, 5000))})
    reps += reps[:40]  # replayed copies
    tables = {
        "loan_officer": frame(spark, "loan_officer", officers),
        "applicants": frame(spark, "applicants", applicants),
        "credit_bureau": frame(spark, "credit_bureau", bureau),
        "loans": frame(spark, "loans", loans),
        "repayments": frame(spark, "repayments", reps),
        **{name: spark.createDataFrame([], schema) for name, schema in FEEDS.items()},
        "ml_scores": frame(spark, "ml_scores", []),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_amortization_equals_the_balance_recursion(spark, sf_small):
    rows = analytics.amortization_schedule(spark, sf_small).toPandas()
    loans = read_table(spark, sf_small, "loans").toPandas().drop_duplicates("loan_id").set_index("loan_id")
    assert len(rows) > 0
    for lid, g in rows.groupby("loan_id"):
        principal0 = float(loans.loc[lid, "loan_amount"])
        r = float(loans.loc[lid, "interest_rate"]) / 100 / 12
        bal = principal0
        for row in g.sort_values("month").itertuples():
            interest = bal * r
            paid = row.emi - interest
            bal -= paid
            assert abs(row.interest - interest) <= 1e-9 * principal0
            assert abs(row.principal - paid) <= 1e-9 * principal0
            assert abs(row.balance - bal) <= 1e-9 * principal0
