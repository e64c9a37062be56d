"""Writing jobs: the gated load, the quarantine load, appends, score ingest and streams.

The dirty rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from loanbook import streaming
from loanbook.operators import cleaning, quality
from loanbook.operators.rows import distinct_rows
from loanbook.plans import append, portfolio
from loanbook.schema import LOAD_ORDER, SCHEMAS
from loanbook.sources import Target, read_loaded, read_portfolio, read_table
from loanbook.sources.manifest import ConcurrentLoadError
from portfolio_fixture import frame, golden


def test_gate_failure_writes_nothing(spark, sf_small, scratch_dir):
    target = f"{scratch_dir}/tables"
    with pytest.raises(portfolio.PortfolioValidationError) as err:
        portfolio.load_portfolio(read_portfolio(spark, sf_small), target)
    assert err.value.violations
    assert not os.path.exists(target)


def test_clean_load_writes_parents_first_once(spark, scratch_dir):
    t = golden(spark)
    target = f"{scratch_dir}/tables"
    written, result = portfolio.load_portfolio(t, target)
    got = [tuple(r) for r in written.collect()]
    assert got == [("loan_officer", 3, 0), ("applicants", 3, 0), ("credit_bureau", 3, 0), ("loans", 5, 0), ("repayments", 7, 0)]
    assert result.enriched_loans.count() == 5
    again, _ = portfolio.load_portfolio(t, target)
    assert [tuple(r) for r in again.collect()] == got
    assert read_loaded(spark, target, "loans").count() == 5


def test_deliveries_add_up_and_clashing_keys_are_refused(spark, scratch_dir):
    first, target = golden(spark), f"{scratch_dir}/tables"
    portfolio.load_portfolio(first, target)
    officer = first["loan_officer"].limit(1)
    second = {n: df.limit(0) for n, df in first.items()} | {
        "loan_officer": officer.withColumn("officer_id", F.lit(99).cast("long")),
        "applicants": first["applicants"].limit(1).withColumn("applicant_id", F.lit(99).cast("long")),
        # Refers to an officer of the first delivery and an applicant of this one.
        "loans": first["loans"].limit(1).withColumns({"loan_id": F.lit(99).cast("long"), "applicant_id": F.lit(99).cast("long")}),
    }
    for _ in range(2):  # sending it again changes nothing
        written = {r.tbl: r.rows_written for r in portfolio.load_portfolio(second, target)[0].collect()}
        assert written == {"loan_officer": 1, "applicants": 1, "credit_bureau": 0, "loans": 1, "repayments": 0}
        assert [read_loaded(spark, target, n).count() for n in LOAD_ORDER] == [4, 4, 3, 6, 7]
    with pytest.raises(portfolio.KeysInTargetError) as err:
        portfolio.load_portfolio(second | {"loan_officer": officer}, target)
    assert err.value.tables == ["loan_officer", "applicants", "loans"]
    assert [read_loaded(spark, target, n).count() for n in LOAD_ORDER] == [4, 4, 3, 6, 7]


def test_stopped_delivery_leaves_the_target_and_a_rerun_completes_it(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/tables"

    def stopped(self, delivery):
        os.makedirs(f"{target}/manifest")
        open(f"{target}/manifest/{self.next:08d}.json", "w").close()
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Target, "publish", stopped)
        portfolio.load_portfolio(golden(spark), target)
    assert [read_loaded(spark, target, n).count() for n in LOAD_ORDER] == [0] * 5
    portfolio.load_portfolio(golden(spark), target)
    assert [read_loaded(spark, target, n).count() for n in LOAD_ORDER] == [3, 3, 3, 5, 7]


def test_of_two_loads_at_once_one_fails(spark, scratch_dir):
    one, other = Target(spark, scratch_dir), Target(spark, scratch_dir)
    portfolio.append_delivery(golden(spark), one, "one")
    with pytest.raises(ConcurrentLoadError):
        portfolio.append_delivery(golden(spark), other, "other")
    assert read_loaded(spark, scratch_dir, "loans").count() == 5


def test_failed_load_reports_every_broken_rule_and_bad_row(spark, scratch_dir):
    t = golden(spark)
    t["loans"] = t["loans"].unionByName(t["loans"].filter("loan_id = 1"))
    t["applicants"] = t["applicants"].unionByName(frame(spark, "applicants", [{"applicant_id": 9, "gender": "X"}]))
    with pytest.raises(portfolio.PortfolioValidationError) as err:
        portfolio.load_portfolio(t, f"{scratch_dir}/tables")
    rules = {(v["tbl"], v["rule"]): v["violations"] for v in err.value.violations}
    assert rules[("loans", "duplicate_key")] == 2 and rules[("applicants", "domain:gender")] == 1
    assert err.value.bad_rows["applicants"] == 1 and err.value.bad_rows["loans"] == 2
    assert not os.path.exists(f"{scratch_dir}/tables")


def test_stopped_append_leaves_no_gap(spark, sf_small, scratch_dir, monkeypatch):
    loans = distinct_rows(read_table(spark, sf_small, "loans"), "loan_id")
    book, batch = loans.filter("loan_id % 2 = 0"), loans.filter("loan_id % 2 = 1")
    target = f"{scratch_dir}/book"
    append.write_book(book, target)
    n, high = book.count(), book.agg(F.max("loan_id")).first()[0]
    real = append.write_once

    def stopped(df, path):
        df.limit(5).write.parquet(f"{target}/_attempt-of-a-stopped-run")
        raise RuntimeError("stopped")

    monkeypatch.setattr(append, "write_once", stopped)
    with pytest.raises(RuntimeError):
        append.append_loans(batch, target)
    assert append.read_book(spark, target).count() == n
    monkeypatch.setattr(append, "write_once", real)
    keys = sorted(r.loan_id for r in append.append_loans(batch, target).collect())
    assert keys == list(range(high + 1, high + 1 + batch.count()))


def test_streams_do_not_depend_on_how_files_are_cut(spark, sf_small, scratch_dir):
    rows = read_table(spark, sf_small, "repayments")
    results = []
    for files in (1, 6):
        source = f"{scratch_dir}/in-{files}"
        rows.repartition(files, "loan_id", "due_date").write.parquet(source)
        base = f"{scratch_dir}/out-{files}"

        def src(source=source):
            return streaming.stream_table(spark, source, "repayments", files_per_trigger=2)

        streaming.run_available(streaming.stream_daily_collections(src(), f"{base}/days", f"{base}/ckpt-days"))
        streaming.run_available(streaming.stream_missed_alerts(src(), f"{base}/missed", f"{base}/alerts", f"{base}/ckpt"))
        days = streaming.daily_collections(spark, f"{base}/days")
        alerts = spark.read.parquet(f"{base}/alerts")
        assert alerts.count() == alerts.select("loan_id").distinct().count()
        results.append((sorted(days.collect()), sorted(r.loan_id for r in alerts.select("loan_id").collect())))
    assert results[0] == results[1]
    paid = rows.filter("paid_date is not null").select("repayment_id").distinct().count()
    assert sum(r.payments for r in results[0][0]) == paid
    assert {r.closed for r in results[0][0]} == {True, False}


def test_quarantine_load_accounts_for_every_row(spark, sf_small, scratch_dir):
    t = read_portfolio(spark, sf_small)
    target = f"{scratch_dir}/tables"
    out = {r.tbl: r for r in portfolio.load_with_quarantine(t, target).collect()}
    clean = cleaning.clean_portfolio({n: t[n] for n in LOAD_ORDER})
    for name in LOAD_ORDER:
        assert out[name].rows_written + out[name].rows_quarantined == clean[name].distinct().count()
    loaded = {n: read_loaded(spark, target, n) for n in LOAD_ORDER}
    for report in (quality.check_not_null(loaded), quality.check_domains(loaded), quality.check_ranges(loaded),
                   quality.check_type_bounds(loaded), quality.check_foreign_keys(loaded)):
        assert report.filter("violations > 0").count() == 0
    assert quality.check_primary_keys(loaded).count() == 0
    bad = Target(spark, target).read_aside("loans")
    assert bad.count() == out["loans"].rows_quarantined and bad.filter(F.col("rule").isNull()).count() == 0
    rerun = {r.tbl: r for r in portfolio.load_with_quarantine(t, target).collect()}
    assert rerun == out
    more = {n: df.limit(0) for n, df in golden(spark).items()} | {"loan_officer": frame(spark, "loan_officer", [
        {"officer_id": i, "full_name": "A", "branch": "B", "region": "North", "joined_date": dt.date(2020, 1, 1)}
        for i in (10**12, loaded["loan_officer"].first().officer_id)])}
    again = {r.tbl: tuple(r)[1:] for r in portfolio.load_with_quarantine(more, target).collect()}
    assert again["loan_officer"] == (1, 1)
    assert read_loaded(spark, target, "loan_officer").count() == out["loan_officer"].rows_written + 1
    assert "key_in_target" in {r.rule for r in Target(spark, target).read_aside("loan_officer").collect()}


def test_quarantine_listing_names_each_rule(spark, scratch_dir):
    t = golden(spark)
    t["applicants"] = t["applicants"].unionByName(frame(spark, "applicants", [
        {"applicant_id": 9, "annual_income": D("1.00"), "gender": "X", "full_name": "n" * 101},
    ]))
    t["loans"] = t["loans"].unionByName(frame(spark, "loans", [
        {"loan_id": 1, "applicant_id": 1, "officer_id": 1, "loan_type": "Gold", "loan_amount": D("1.00"),
         "interest_rate": D("1.00"), "tenure_months": 1, "application_date": dt.date(2021, 1, 1),
         "default_flag": False},
        {"loan_id": 7, "applicant_id": 99, "officer_id": 1, "loan_type": "Home", "loan_amount": D("1.00"),
         "interest_rate": D("1.00"), "tenure_months": 1, "application_date": dt.date(2021, 1, 1),
         "default_flag": False},
    ]))
    t["repayments"] = t["repayments"].unionByName(frame(spark, "repayments", [
        {"repayment_id": 50, "loan_id": 2, "due_date": dt.date(2021, 1, 1), "payment_status": "Paid",
         "amount_due": D("100000000.00")},
    ]))
    path = f"{scratch_dir}/quarantine"
    portfolio.write_quarantine_listing(t, path)
    got = {(r.tbl, r.key_value, r.rule) for r in spark.read.parquet(path).collect()}
    assert got == {
        ("applicants", 9, "domain:gender"),
        ("applicants", 9, "bounds:full_name"),
        ("loans", 1, "duplicate_key"),
        ("loans", 7, "orphan:applicant_id"),
        ("repayments", 50, "bounds:amount_due"),
    }


def test_loan_append_is_dense_and_idempotent(spark, sf_small, scratch_dir):
    loans = distinct_rows(read_table(spark, sf_small, "loans"), "loan_id")
    cut = F.col("application_date") < F.lit(dt.date(2023, 7, 1))
    book, batch = loans.filter(cut), loans.filter(~cut)
    target = f"{scratch_dir}/book"
    append.write_book(book, target)
    high = book.agg(F.max("loan_id")).first()[0]
    keys = append.append_loans(batch, target).orderBy("loan_id").collect()
    assert [r.loan_id for r in keys] == list(range(high + 1, high + 1 + batch.count()))
    order = sorted(keys, key=lambda r: (r.application_date, r.source_loan_id))
    assert [r.source_loan_id for r in order] == [r.source_loan_id for r in keys]
    again = append.append_loans(batch, target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, keys))
    assert append.read_book(spark, target).count() == book.count() + batch.count()


def test_streams_restart_without_repeats(spark, sf_small, scratch_dir):
    def src():
        return streaming.stream_table(spark, streaming.table_glob(sf_small, "repayments"), "repayments")

    out, ckpt = f"{scratch_dir}/dedup", f"{scratch_dir}/ckpt-dedup"
    streaming.run_available(streaming.stream_repayment_dedup(src(), out, ckpt))
    n = spark.read.parquet(out).count()
    streaming.run_available(streaming.stream_repayment_dedup(src(), out, ckpt))
    assert spark.read.parquet(out).count() == n == read_table(spark, sf_small, "repayments").distinct().count()

    out, ckpt = f"{scratch_dir}/counts", f"{scratch_dir}/ckpt-counts"
    streaming.run_available(streaming.stream_repayment_counts(src(), out, ckpt))
    before = streaming.read_current(spark, out, ["loan_id"]).collect()
    streaming.run_available(streaming.stream_repayment_counts(src(), out, ckpt))
    assert sorted(streaming.read_current(spark, out, ["loan_id"]).collect()) == sorted(before)

    out, alerts, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/alerts", f"{scratch_dir}/ckpt-alerts"
    streaming.run_available(streaming.stream_missed_alerts(src(), out, alerts, ckpt))
    streaming.run_available(streaming.stream_missed_alerts(src(), out, alerts, ckpt))
    sink = spark.read.parquet(alerts)
    assert sink.count() == sink.select("loan_id").distinct().count() > 0


def test_update_stream_compacts_to_current_rows(spark, sf_small, scratch_dir):
    src = streaming.stream_table(spark, streaming.table_glob(sf_small, "loans"), "loans")
    out, ckpt = f"{scratch_dir}/monthly", f"{scratch_dir}/ckpt-monthly"
    streaming.run_available(streaming.stream_monthly_default_rate(src, out, ckpt))
    n = streaming.compact_updates(spark, out, ["loan_month"], f"{scratch_dir}/monthly-current")
    current = spark.read.parquet(f"{scratch_dir}/monthly-current")
    assert n == current.count() == current.select("loan_month").distinct().count()
    assert current.agg(F.sum("total_loans")).first()[0] == read_table(spark, sf_small, "loans").select("loan_id").distinct().count()


def test_row_rules_in_one_pass_agree_with_each_check(spark, sf_small):
    t = read_portfolio(spark, sf_small)
    combined = {(r.tbl, r.check, r.column_name): r.violations for r in quality.check_row_rules(t).collect()}
    for check, report in (("not_null", quality.check_not_null(t)), ("domain", quality.check_domains(t)),
                          ("range", quality.check_ranges(t)), ("bounds", quality.check_type_bounds(t))):
        for r in report.collect():
            assert combined[(r.tbl, check, r.column_name)] == r.violations
    assert combined[("loans", "denied_with_approval", "denied_with_approval")] >= 0
