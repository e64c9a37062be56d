"""Sources and sinks: typed reads, conforming, defaults, keys and a JDBC round trip."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanbook.schema import SCHEMAS
from loanbook.sources import (
    apply_defaults,
    assign_keys,
    conform_schema,
    key_high_water,
    key_high_waters,
    read_jdbc_table,
    read_table,
    write_jdbc,
    write_once,
)


def test_read_table_uses_declared_schema(spark, sf_small):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf_small, name).schema == schema


def test_conform_schema_orders_drops_and_nulls_nan(spark):
    df = spark.createDataFrame([(float("nan"), 7, "x", 1.5)], "annual_income double, applicant_id int, extra string, age double")
    out = conform_schema(df, "applicants")
    assert out.columns == SCHEMAS["applicants"].names
    row = out.first()
    assert row.annual_income is None and row.applicant_id == 7 and row.age == 1 and row.full_name is None


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "bureau_id long, bankruptcies int")
    out = apply_defaults(df, "credit_bureau").first()
    assert out.bankruptcies is None and out.existing_loans_count == 0 and out.missed_payments_count == 0
    stamp = dt.datetime(2025, 1, 1)
    scores = apply_defaults(spark.createDataFrame([(1,)], "score_id long"), "ml_scores", stamp)
    assert scores.first().scored_at == stamp


def test_dense_keys_follow_order_without_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"), F.col("id").alias("u"))
    keyed = assign_keys(df, "k", ["v", "u"], start=101, partitions=7).orderBy("k").collect()
    assert [r.k for r in keyed] == list(range(101, 1101))
    assert [r.v for r in keyed] == sorted(r.v for r in keyed)
    assert key_high_water(spark.range(0).toDF("k"), "k").first().high_water == 0


def test_write_once_skips_a_finished_write(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    assert write_once(spark.range(5), path) == 5
    assert write_once(spark.range(9), path) == 5


def test_jdbc_round_trip_embedded_derby(spark, scratch_dir):
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'db')};create=true"
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(1200)], "officer_id long, full_name string")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    assert write_jdbc(rows, url, "OFFICERS", props, partitions=2) == 1200


def test_jdbc_partitioned_read_conforms(spark, sf_small, scratch_dir):
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'db2')};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    officers = read_table(spark, sf_small, "loan_officer")
    write_jdbc(officers, url, "LOAN_OFFICER", props)
    back = read_jdbc_table(spark, url, "loan_officer", 1, 10, 3, props, source_table="LOAN_OFFICER")
    assert back.schema == SCHEMAS["loan_officer"]
    assert back.rdd.getNumPartitions() == 3
    assert back.exceptAll(officers).count() == 0 and officers.exceptAll(back).count() == 0


def test_key_high_waters_per_table(spark, sf_small):
    from loanbook.sources import read_portfolio

    got = dict(tuple(r) for r in key_high_waters(read_portfolio(spark, sf_small, ["loans", "repayments"])).collect())
    assert got["loans"] == read_table(spark, sf_small, "loans").agg(F.max("loan_id")).first()[0]


def test_write_once_ignores_stopped_attempts_and_refuses_stray_files(spark, scratch_dir):
    import pytest

    from loanbook.sources.writers import PartialOutputError

    spark.range(2).write.parquet(f"{scratch_dir}/_attempt-stopped")
    assert write_once(spark.range(4), f"{scratch_dir}/table") == 4
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 4
    stray = f"{scratch_dir}/stray"
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stray)
    with pytest.raises(PartialOutputError):
        write_once(spark.range(4), stray)


def test_dense_keys_of_many_wide_rows(spark):
    rows = spark.range(1_000_000).selectExpr("hash(id) % 1000 as day", "id", "repeat('x', 50) as payload")
    for partitions in (8, 200):
        keyed = assign_keys(rows, "key", ["day", "id"], start=7, partitions=partitions)
        assert tuple(keyed.selectExpr("count(distinct key)", "min(key)", "max(key)").first()) == (1_000_000, 7, 1_000_006)
        ordered = keyed.selectExpr("corr(key, day) > 0.99").first()[0]
        assert ordered
