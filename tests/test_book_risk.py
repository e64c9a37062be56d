"""Loss distribution, yields, period summaries and duplicate people against direct computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from compare import duck
from loanbook.operators import people, periods, returns, risk
from loanbook.operators.graph import components
from loanbook.plans import analytics
from loanbook.schema import FEEDS, SCHEMAS
from loanbook.sources import read_table
from portfolio_fixture import frame


@pytest.mark.parametrize("loans", [1, 12, 280, 320, 5000])
def test_loss_quantiles_match_simulation(loans):
    rng = np.random.default_rng(loans)
    p, amount = rng.integers(2, 60, loans) / 100, np.exp(rng.normal(13, 1, loans)).round(2)
    totals = np.concatenate([(rng.random((500, loans)) < p) @ amount for _ in range(400)])
    for level, q in zip(risk.LEVELS, risk.loss_quantiles(p, amount, np.ones(loans, np.int64)), strict=True):
        slack = 4 * np.sqrt(level * (1 - level) / len(totals))
        assert (totals <= 1.01 * q).mean() >= level - slack and (totals < 0.99 * q).mean() <= level + slack


def test_loss_of_the_book_equals_the_segments(spark, sf_small):
    got = analytics.portfolio_loss_distribution(spark, sf_small).where("level = 0.5").collect()
    whole = next(r for r in got if r.loan_type is None)
    assert whole.expected_loss == pytest.approx(sum(r.expected_loss for r in got if r.loan_type is not None))
    segments = analytics.expected_loss_by_segment(spark, sf_small).selectExpr("sum(expected_loss)").first()[0]
    assert whole.expected_loss == pytest.approx(segments, rel=1e-3)


def test_pooling_equals_a_small_hand_calculation():
    rows = [(300, 2, 1), (400, 2, 2), (500, 4, 1), (600, 4, 1), (700, 1, 0)]
    assert risk.pooled(rows) == [[300, 400, 4, 3], [500, 600, 8, 2], [700, 700, 1, 0]]


def day(n):
    return dt.date(2022, 1, 1) + dt.timedelta(days=n)


def test_yields_discount_the_money_back_to_what_was_lent(spark):
    rng = random.Random(4)
    flows = {i: [(rng.randint(1, 1000), round(rng.uniform(1, 400), 2)) for _ in range(rng.randint(1, 12))] for i in range(1, 60)}
    flows |= {60: [(365, 1100.0)], 61: [(10, 400.0), (700, 600.0)], 62: [(1, 0.01)], 63: [(1, 5000.0)], 64: [], 65: [(0, 500.0)], 66: [(2000, 1001.0)]}
    loans = frame(spark, "loans", [{"loan_id": i, "loan_amount": Decimal("1000.00"), "approval_date": day(0), "loan_status": "Approved"} for i in flows])
    paid = [(i, day(d), a) for i, f in flows.items() for d, a in f]
    repayments = frame(spark, "repayments", [
        {"repayment_id": n, "loan_id": i, "paid_date": d, "amount_paid": Decimal(f"{a:.2f}"), "payment_status": "Paid"} for n, (i, d, a) in enumerate(paid)])
    got = {r.loan_id: r for r in returns.realised_yield(loans, repayments).collect()}
    assert set(got) == set(flows)
    assert (got[60].yield_pct, got[61].yield_pct, got[62].yield_pct, got[63].yield_pct) == (10.0, 0.0, -100.0, None)
    assert got[64].yield_pct is got[65].yield_pct is None and got[65].repaid == 0
    for i in [*range(1, 60), 66]:
        worth = lambda pct: sum(a / (1 + pct / 100) ** (d / 365) for d, a in flows[i])
        y = got[i].yield_pct
        assert y > -100 and worth(y + 0.006) <= 1000 <= worth(max(y - 0.006, -99.999999)), (i, y)


def test_yields_need_no_python_worker(spark, sf_small):
    plan = analytics.realised_yield(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_any_period_comes_from_stored_months(spark, sf_medium, scratch_dir):
    loans, stored = read_table(spark, sf_medium, "loans"), f"{scratch_dir}/months"
    periods.store_summaries(loans.where("application_date < '2023-01-01'"), stored)
    before = spark.read.parquet(stored).collect()
    periods.store_summaries(loans, stored)
    after = spark.read.parquet(stored).collect()
    assert len(after) == len(before) + 12 and all(r in after for r in before)
    exact = duck(sf_medium).execute("""
        WITH l AS (SELECT DISTINCT * FROM loans), m AS (SELECT DISTINCT date_trunc('month', application_date) AS month FROM l)
        SELECT CAST(a.month AS DATE), CAST(b.month AS DATE), count(*), count(DISTINCT applicant_id), list(loan_amount ORDER BY loan_amount) FILTER (loan_amount IS NOT NULL)
        FROM m a JOIN m b ON a.month <= b.month JOIN l ON date_trunc('month', application_date) BETWEEN a.month AND b.month GROUP BY ALL""").fetchall()
    got = {(r.from_month, r.to_month): r for r in periods.any_period(spark, stored).collect()}
    assert len(got) == len(exact)
    close = 0
    for first, last, n, borrowers, amounts in exact:
        r = got[(first, last)]
        close += abs(r.borrowers - borrowers) <= 0.03 * borrowers
        ranks = np.flatnonzero(np.array(amounts) == r.median_amount) + 1
        assert r.applications == n and min(abs(ranks - (len(amounts) + 1) / 2)) <= max(1, 0.02 * len(amounts))
    assert close >= 0.95 * len(exact)


def test_close_names_match_all_pairs(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(150)}
    rows = [("x" if i % 2 else "y", n, i) for i, n in enumerate(sorted(names))]
    df = spark.createDataFrame(rows, "shared string, name string, id long")
    got = {frozenset(r) for r in people.close_names(df).collect()}
    pairs = df.alias("a").crossJoin(df.alias("b")).where("a.shared = b.shared and a.id < b.id and levenshtein(a.name, b.name) <= 2")
    assert got == {frozenset(r) for r in pairs.select("a.id", "b.id").collect()}


def test_duplicates_with_unknown_dates_and_shared_phones(spark):
    born = dt.date(1990, 1, 1)
    rows = [(9, "Asha  Rao", None, "12345 67890", born), (4, "asha rao", born, "1234567890", born), (7, "Asha Roa", born, None, born),
            (2, "Vikram Sen", None, "1234567890", born), (3, "Vikram Sen", born, " - ", born), (5, "Vikram Sen", None, None, born)]
    got = {tuple(r) for r in people.duplicate_applicants(spark.createDataFrame(rows, FEEDS["registrations"])).collect()}
    assert got == {(9, 4, 3), (4, 4, 3), (7, 4, 3), (2, 2, 1), (3, 3, 1), (5, 5, 1)}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(200, 200), (None, 3), (300, 301), (301, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {300: 300, 301: 300}


def test_empty_tables(spark):
    empty = {n: spark.createDataFrame([], s) for n, s in (SCHEMAS | FEEDS).items()}
    assert risk.time_to_default(empty["loans"], empty["repayments"]).count() == 0
    assert risk.portfolio_loss_distribution(empty["loans"], empty["applicants"], empty["credit_bureau"]).count() == 0
    assert risk.learned_score_bands(empty["loans"], empty["credit_bureau"]).count() == 0
    assert returns.realised_yield(empty["loans"], empty["repayments"]).count() == 0
    assert people.duplicate_applicants(empty["registrations"]).count() == 0
