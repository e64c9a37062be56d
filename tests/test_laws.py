"""Laws of queries without a single fixed answer: schedules, samples, sketches, models."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from loanbook.operators import approx, sampling
from loanbook.plans import analytics
from loanbook.sources import read_portfolio, read_table


def test_amortization_balances_close(spark, sf_small):
    sched = analytics.amortization_schedule(spark, sf_small)
    per_loan = sched.groupBy("loan_id").agg(
        F.sum("principal").alias("paid"), F.max("month").alias("n"),
        F.max_by("balance", "month").alias("last"), F.count(F.lit(1)).alias("rows"),
    )
    loans = read_table(spark, sf_small, "loans").select(
        "loan_id", F.col("loan_amount").cast("double").alias("P"), "tenure_months").distinct()
    bad = per_loan.join(loans, "loan_id").filter(
        (F.abs(F.col("paid") - F.col("P")) > F.col("P") * 1e-6)
        | (F.abs(F.col("last")) > F.col("P") * 1e-6)
        | (F.col("rows") != F.col("tenure_months"))
    )
    assert per_loan.count() > 0
    assert bad.count() == 0


def test_audit_sample_counts_and_repeatability(spark, sf_medium):
    loans = read_table(spark, sf_medium, "loans")
    a = sampling.audit_sample(loans, 0.01, seed=7)
    b = sampling.audit_sample(loans, 0.01, seed=7)
    c = sampling.audit_sample(loans, 0.01, seed=8)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() > 0
    books = loans.select("loan_id", "officer_id").distinct().groupBy("officer_id").count().collect()
    taken = {r.officer_id: r["count"] for r in a.groupBy("officer_id").count().collect()}
    for r in books:
        assert taken[r.officer_id] == max(1, math.ceil(0.01 * r["count"]))
    assert a.join(loans.select("loan_id", "officer_id"), ["loan_id", "officer_id"], "left_anti").count() == 0


def test_audit_sample_large_fraction_falls_back_exactly(spark, sf_small):
    loans = read_table(spark, sf_small, "loans")
    got = sampling.audit_sample(loans, 0.9, seed=3)
    books = {r.officer_id: r["count"] for r in loans.select("loan_id", "officer_id").distinct()
             .groupBy("officer_id").count().collect()}
    taken = {r.officer_id: r["count"] for r in got.groupBy("officer_id").count().collect()}
    assert taken == {k: max(1, math.ceil(0.9 * m)) for k, m in books.items()}


def _rank_ok(values: pd.Series, picked, q: float) -> bool:
    s = values.sort_values().reset_index(drop=True)
    n = len(s)
    lo = (s < picked).sum() + 1
    hi = (s <= picked).sum()
    target = q * n
    return picked in set(s) and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n)


def test_income_quantiles_within_one_percent(spark, sf_medium):
    apps = read_table(spark, sf_medium, "applicants").toPandas()
    got = approx.approx_income_quantiles(read_table(spark, sf_medium, "applicants")).collect()
    for r in got:
        vals = apps[(apps.employment_type == r.employment_type) & apps.annual_income.notna()].annual_income
        assert r.n == len(vals)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_ok(vals, r[name], q), (r.employment_type, name)


def test_days_late_quantiles_are_exact_ranks(spark, sf_medium):
    t = read_portfolio(spark, sf_medium, ["repayments", "loans"])
    got = approx.days_late_quantiles(t["repayments"], t["loans"]).collect()
    rep = t["repayments"].distinct().filter("paid_date is not null").select(
        "loan_id", F.datediff("paid_date", "due_date").alias("d"))
    types = t["loans"].select("loan_id", "loan_type").distinct()
    pdf = rep.join(types, "loan_id").toPandas()
    for r in got:
        vals = pdf[pdf.loan_type == r.loan_type].d
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_distinct_borrowers_within_three_percent(spark, sf_medium):
    loans = read_table(spark, sf_medium, "loans")
    got = approx.approx_distinct_borrowers_by_month(loans).join(
        loans.groupBy(F.trunc("application_date", "month").alias("loan_month"))
        .agg(F.countDistinct("applicant_id").alias("exact"), F.count(F.lit(1)).alias("n")),
        "loan_month",
    ).collect()
    ok = sum(abs(r.borrowers - r.exact) <= 0.03 * r.exact for r in got)
    assert ok >= 0.95 * len(got)
    assert all(r.applications == r.n for r in got)


def test_vintage_curve_never_falls(spark, sf_small):
    curve = analytics.vintage_missed_curve(spark, sf_small).toPandas().sort_values(["cohort", "month_on_book"])
    for _, g in curve.groupby("cohort"):
        assert (g.missed_loans.diff().dropna() >= 0).all()
        assert len(g) == 120


def test_roll_rate_shares_sum_to_hundred(spark, sf_small):
    m = analytics.roll_rate_matrix(spark, sf_small).toPandas()
    for _, g in m.groupby("from_bucket"):
        assert abs(g.share_pct.sum() - 100) < 0.1


def _auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
