"""Payment streams fed file by file, with restarts in between. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from loanbook.schema import FEEDS
from loanbook.streaming import payments as streams
from loanbook.streaming import run_available, stream_table
from portfolio_fixture import frame

DAY = dt.timedelta(days=1)
START = dt.datetime(2022, 1, 1)


def feed(spark, rows, path):
    """Add a file of payments (repayment_id, days since the start)."""
    data = [(i, (START + DAY * d).date(), None, START + DAY * d) for i, d in rows]
    spark.createDataFrame(data, FEEDS["payment_feed"]).coalesce(1).write.mode("append").parquet(path)


def instalments(spark, rows):
    """(repayment_id, loan_id, due day since the start)"""
    return frame(spark, "repayments", [{"repayment_id": i, "loan_id": loan, "due_date": (START + DAY * d).date()} for i, loan, d in rows])


def test_each_silence_is_alerted_once_across_restarts(spark, scratch_dir):
    source, alerts, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "alerts", "checkpoint"))
    # Loan 1 pays on days 0 and 60, then on 130; loan 2 never has anything due; loan 3 keeps paying.
    dues = instalments(spark, [(1, 1, 0), (2, 1, 60), (3, 1, 100), (4, 1, 120), (5, 2, 0), (6, 3, 50), (7, 3, 100), (8, 3, 150)])
    alerted = []
    for rows in ([(1, 0), (5, 0), (6, 50)], [(2, 60), (7, 100)], [(8, 120 + 1 / 24)], [(3, 130), (2, 60), (8, 150)], [(99, 400), (7, 400)]):
        feed(spark, rows, source)
        run_available(streams.stream_silent_loans(stream_table(spark, source, "payment_feed"), dues, alerts, checkpoint))
        got = spark.read.parquet(alerts).collect()
        alerted.append(sorted((r.loan_id, (r.silent_since - START).days, r.instalments_due) for r in got))
    assert alerted == [[], [], [(1, 60, 2)], [(1, 60, 2)], [(1, 60, 2)]]


def test_matches_come_at_once_and_the_rest_after_the_wait(spark, scratch_dir):
    source, due_source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "due", "out", "checkpoint"))
    # 1: exactly 60 days late. 2: a day later than that. 3: early. 4: never paid. 5: paid without an instalment.
    instalments(spark, [(1, 1, 0), (2, 1, 0), (3, 1, 70), (4, 1, 61)]).write.parquet(due_source)
    outcomes = []
    for rows in ([(3, 15), (5, 2)], [(1, 60), (1, 60)], [(2, 61)], [(3, 15), (9, 121)], [(9, 121.5)]):
        feed(spark, rows, source)
        run_available(streams.stream_payment_matching(
            stream_table(spark, due_source, "repayments"), stream_table(spark, source, "payment_feed"), out, checkpoint))
        outcomes.append(sorted((r.repayment_id, r.outcome) for r in spark.read.parquet(out).collect()))
    assert outcomes[0] == [(3, "matched")]
    assert outcomes[1] == [(1, "matched"), (3, "matched")]
    assert outcomes[2] == [(1, "matched"), (2, "unpaid"), (3, "matched")]
    assert outcomes[3] == sorted([*outcomes[2], (5, "no instalment")])
    assert outcomes[4] == [(1, "matched"), (2, "no instalment"), (2, "unpaid"), (3, "matched"), (4, "unpaid"), (5, "no instalment")]


def test_a_payment_behind_the_newest_one_still_finds_its_instalment(spark, scratch_dir):
    source, due_source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "due", "out", "checkpoint"))
    instalments(spark, [(1, 1, 30)]).write.parquet(due_source)
    for rows in ([(9, 50)], [(1, 40)]):
        feed(spark, rows, source)
        query = streams.stream_payment_matching(
            stream_table(spark, due_source, "repayments"), stream_table(spark, source, "payment_feed"), out, checkpoint)
        run_available(query)
    assert [(r.repayment_id, r.outcome) for r in spark.read.parquet(out).collect()] == [(1, "matched")]
    assert not query.lastProgress["stateOperators"]  # waiting rows lie in tables, not in the memory of executors


def test_arrivals_count_once_and_late_rows_are_set_aside(spark, scratch_dir):
    source, totals, aside, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "totals", "aside", "checkpoint"))
    remembered, arrived = [], 0
    # A copy within a file, one in the next file, then a payment and a copy from long before, and one just within the delay.
    for rows in ([(1, 0), (1, 0), (2, 1)], [(2, 1), (3, 1)], [(4, 30), (5, 30)], [(6, 31)], [(7, 2), (1, 0), (8, 29.5)], [(9, 60)], [(10, 60)]):
        feed(spark, rows, source)
        query = streams.stream_arrivals(stream_table(spark, source, "payment_feed"), totals, aside, checkpoint)
        run_available(query)
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        arrived += len(rows)
    got = {(r.received_on - START.date()).days: (r.payments, r.set_aside) for r in streams.arrivals_by_day(spark, totals, aside).collect()}
    assert got == {0: (1, 2), 1: (2, 1), 2: (0, 1), 29: (1, 0), 30: (2, 0), 31: (1, 0), 60: (2, 0)}
    assert sum(map(sum, got.values())) == arrived
    late = {(r.repayment_id, r.copies) for r in spark.read.parquet(aside).where("received_at >= '2022-01-03'").collect()}
    assert late == {(7, 1)}
    assert remembered[-1] <= 2
