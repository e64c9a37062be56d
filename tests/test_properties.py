"""Properties: results ignore partitioning, bands partition the book, rounding is exact."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.functions import half_up_quotient
from loanbook.operators import reports
from loanbook.operators.rows import distinct_rows
from loanbook.sources import read_portfolio


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bands_partition_the_joined_book(spark, sf_small):
    t = read_portfolio(spark, sf_small)
    joined = distinct_rows(t["loans"], "loan_id").join(t["applicants"], "applicant_id").count()
    seg = reports.default_rate_by_segment(t["loans"], t["applicants"]).agg(F.sum("total_loans")).first()[0]
    assert seg == joined
    by_bureau = distinct_rows(t["loans"], "loan_id").join(t["credit_bureau"], "applicant_id").count()
    bands = reports.credit_band_analysis(t["loans"], t["credit_bureau"]).agg(F.sum("total_loans")).first()[0]
    assert bands == by_bureau
    seq = reports.default_rate_by_loan_sequence(t["loans"]).agg(F.sum("loans")).first()[0]
    assert seq == distinct_rows(t["loans"], "loan_id").count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_half_up_quotient_matches_decimal(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_quotient("n", "d", places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want
