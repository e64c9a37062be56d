"""The command-line runner."""

from __future__ import annotations

from loanbook.__main__ import jobs, main


def test_lists_every_job():
    names = jobs()
    assert {"default_rate_by_segment", "portfolio_load", "stream_missed_alerts", "officer_book_concentration"} <= set(names)
    assert len(names) >= 70


def test_run_writes_the_result(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/segment"
    assert main(["run", "default_rate_by_segment", sf_small, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf_small, out]) == 2
