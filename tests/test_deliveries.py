"""Merging deliveries into the loan book and the bureau table."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from loanbook.plans.deliveries import MissingColumnsError, in_table_layout, merge_bureau_deliveries, read_loan_book, upsert_loans
from loanbook.schema import SCHEMAS

DAY = dt.date(2023, 1, 5)


def loan(loan_id, status="Approved", approved=DAY):
    return (loan_id, 10, 20, "Home", Decimal("50000.00"), Decimal("9.50"), 12, DAY, approved, status, False)


def test_upsert_replaces_whole_rows_and_repeats_without_effect(spark, tmp_path):
    target = str(tmp_path / "book")
    upsert_loans(spark.createDataFrame([loan(1), loan(2), loan(3, None)], SCHEMAS["loans"]), target)
    delivery = spark.createDataFrame([loan(2, "Closed", None), loan(3, None), loan(4)], SCHEMAS["loans"])
    first = {r.loan_id: (r.change, r.loan_status, r.approval_date) for r in upsert_loans(delivery, target).collect()}
    assert first == {1: ("unchanged", "Approved", DAY), 2: ("updated", "Closed", None), 3: ("unchanged", None, DAY),
                     4: ("inserted", "Approved", DAY)}
    assert {r.change for r in upsert_loans(delivery, target).collect()} == {"unchanged"}
    assert sorted(os.listdir(target)) == ["version=1", "version=2"]
    assert read_loan_book(spark, target).count() == 4


def test_stopped_upsert_leaves_the_old_book(spark, tmp_path):
    target = tmp_path / "book"
    upsert_loans(spark.createDataFrame([loan(1)], SCHEMAS["loans"]), str(target))
    (target / "_attempt-stopped").mkdir()
    assert [r.loan_id for r in read_loan_book(spark, str(target)).collect()] == [1]


def test_delivery_defaults_fill_missing_columns_only(spark, tmp_path):
    narrow = spark.createDataFrame([(1, 10, 700, DAY)], "bureau_id long, applicant_id long, credit_score int, bureau_pull_date date")
    full = spark.createDataFrame([(2, 11, None, None, None, None, None, DAY)], SCHEMAS["credit_bureau"])
    rows = {r.bureau_id: tuple(r)[2:7] for r in merge_bureau_deliveries([narrow, full], str(tmp_path / "bureau")).collect()}
    assert rows == {1: (700, 0, Decimal("0.00"), 0, 0), 2: (None,) * 5}


def test_delivery_without_a_required_column_is_refused(spark):
    with pytest.raises(MissingColumnsError, match="credit_score"):
        in_table_layout(spark.createDataFrame([(1, 10, DAY)], "bureau_id long, applicant_id long, bureau_pull_date date"), "credit_bureau")
