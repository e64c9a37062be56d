"""Structured Streaming versions of the portfolio feeds.

Each stream reads a folder (or glob) of Parquet files with the table's
declared schema, files in arrival order, and writes through a checkpoint:

- appends go to a file sink, whose commit log makes each micro-batch's
  output appear exactly once, so a restart neither loses nor repeats rows;
- running aggregates are kept in Spark's state store and each micro-batch's
  changed rows are written to a folder named by the batch id. A batch
  re-run after a failure finds its folder committed and skips it, so nothing
  is counted twice; the current table is the latest row per key across batches.

``run_available`` drives a query over everything present (``availableNow``)
and waits for it, which is how the batch-style jobs below use them. A
production deployment runs the same queries with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions import first_of_month, pct, status_key
from loanbook.operators.cleaning import clean_loans
from loanbook.operators.scores import DEFAULT_INGEST_TIME, SCORE_COLUMNS, score_rules
from loanbook.schema import FEEDS, SCHEMAS
from loanbook.session import run_dir
from loanbook.sources import path_exists, table_path, write_once

FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, path: str, table: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream Parquet files of ``table`` from ``path`` (a folder or a glob), oldest first."""
    return (
        spark.readStream.schema((SCHEMAS | FEEDS)[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def table_glob(root: str, table: str) -> str:
    """A glob naming one table's files under ``root``; also matches a single file."""
    path = table_path(root, table)
    return path[:-1] + "[" + path[-1] + "]"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(df: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("_batch", F.lit(batch_id).cast("long")), f"{target}/batch={batch_id}")
    return write


def update_stream(df: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``target/batch=<id>`` (idempotent per batch)."""
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(target))
        .trigger(availableNow=True)
        .start()
    )


def read_current(spark: SparkSession, target: str, key: list[str]) -> DataFrame:
    """The latest row per ``key`` across the batch folders of an update stream."""
    rows = spark.read.parquet(target)
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in key and c != "batch"]), "_batch")
    out = rows.groupBy(*key).agg(latest.alias("_r")).select(*key, "_r.*")
    return out.drop("_batch")


def compact_updates(spark: SparkSession, target: str, key: list[str], out: str) -> int:
    """Fold the batch folders of an update stream into one current table at ``out``.

    Run it periodically: readers then scan ``out`` (plus any batches written
    after it) instead of every batch since the stream started. Returns rows.
    """
    return write_once(read_current(spark, target, key), out)


# Loans ------------------------------------------------------------------

def stream_loan_load(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Clean each arriving loan and append the first arrival of each loan_id."""
    first = source.dropDuplicates(["loan_id"])
    return append_stream(clean_loans(first), target, checkpoint)


def stream_monthly_default_rate(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running application and default counts per application month."""
    first = source.dropDuplicates(["loan_id"])
    counts = first.groupBy(first_of_month("application_date").alias("loan_month")).agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(F.coalesce(F.col("default_flag"), F.lit(False))).alias("defaults"),
    )
    return update_stream(counts, target, checkpoint)


# Repayments -------------------------------------------------------------

def stream_repayment_dedup(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append the first arrival of each repayment_id; later replays are dropped."""
    return append_stream(source.dropDuplicates(["repayment_id"]), target, checkpoint)


def stream_repayment_counts(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running paid, late and missed counts, amount paid and last due date per loan."""
    s = status_key("payment_status")
    per_loan = source.dropDuplicates(["repayment_id"]).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.coalesce(s == "paid", F.lit(False))).alias("paid"),
        F.count_if(F.coalesce(s == "late", F.lit(False))).alias("late"),
        F.count_if(F.coalesce(s == "missed", F.lit(False))).alias("missed"),
        F.sum("amount_paid").alias("amount_paid"),
        F.max("due_date").alias("last_due"),
    )
    return update_stream(per_loan, target, checkpoint)


ALERT_AT = 3


def missed_loans(missed: DataFrame) -> DataFrame:
    """(loan_id, alert_due, missed_so_far) of loans with three or more missed rows.

    ``missed`` counts them by loan and due date; ``alert_due`` is the date of the third.
    """
    so_far = F.sum("missed").over(Window.partitionBy("loan_id").orderBy("due_date"))
    return missed.withColumn("_n", so_far).groupBy("loan_id").agg(
        F.min(F.when(F.col("_n") >= ALERT_AT, F.col("due_date"))).alias("alert_due"),
        F.sum("missed").alias("missed_so_far"),
    ).filter(F.col("missed_so_far") >= ALERT_AT)


def stream_missed_alerts(source: DataFrame, target: str, alerts: str, checkpoint: str) -> StreamingQuery:
    """One alert per loan when its third missed instalment arrives.

    ``target`` keeps the number of missed rows by loan and due date. After each
    batch, loans of that batch that have reached three and were never alerted
    before go to ``alerts``.
    """
    missed = source.dropDuplicates(["repayment_id"]).filter(
        F.coalesce(status_key("payment_status") == "missed", F.lit(False))
    ).groupBy("loan_id", "due_date").agg(F.count(F.lit(1)).alias("missed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _batch_writer(target)(batch, batch_id)
        now = spark.read.parquet(f"{target}/batch={batch_id}").select("loan_id").distinct()
        reached = missed_loans(read_current(spark, target, ["loan_id", "due_date"]).join(now, "loan_id", "left_semi"))
        if path_exists(spark, alerts):
            reached = reached.join(spark.read.parquet(alerts).select("loan_id"), "loan_id", "left_anti")
        write_once(reached, f"{alerts}/batch={batch_id}")

    return (
        missed.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


LATENESS_DAYS = 30


def stream_daily_collections(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running number and sum of payments per paid date, each repayment_id counted once.

    Late rows are added to their day whenever they arrive, so the totals do not
    depend on how the input is cut into files or batches.
    """
    daily = source.filter(F.col("paid_date").isNotNull()).dropDuplicates(["repayment_id"]) \
        .groupBy("paid_date").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_paid").alias("collected"))
    return update_stream(daily, target, checkpoint)


def daily_collections(spark: SparkSession, target: str, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """(paid_date, payments, collected, closed): current totals of each day.

    A day is closed once payments of more than ``lateness_days`` later have
    arrived. What still comes in for a closed day corrects its total.
    """
    days = read_current(spark, target, ["paid_date"])
    last = days.agg(F.max("paid_date")).first()[0]
    return days.select(
        "paid_date", "payments", F.col("collected").cast("decimal(22,2)").alias("collected"),
        (F.col("paid_date") < F.date_sub(F.lit(last).cast("date"), lateness_days)).alias("closed"),
    )


# Scores -----------------------------------------------------------------

def stream_score_ingest(source: DataFrame, loans: DataFrame, applicants: DataFrame,
                        target: str, rejects: str, checkpoint: str,
                        ingest_time: dt.datetime = DEFAULT_INGEST_TIME) -> StreamingQuery:
    """Validate arriving score rows against static loans and applicants.

    Accepted rows go to ``target`` and rejected rows, with their rule, to
    ``rejects``; each score_id is processed once even when replayed.
    """
    loan_ids = loans.select(F.col("loan_id").alias("_lid")).distinct().withColumn("_loan_ok", F.lit(True))
    app_ids = applicants.select(F.col("applicant_id").alias("_aid")).distinct().withColumn("_app_ok", F.lit(True))
    checks = [(n, F.coalesce(ok, F.lit(False))) for n, ok in score_rules()]
    checks += [
        ("unknown_loan", F.coalesce(F.col("_loan_ok"), F.lit(False))),
        ("unknown_applicant", F.coalesce(F.col("_app_ok"), F.lit(False))),
    ]
    rule = None
    for name, ok in checks:
        rule = F.when(~ok, F.lit(name)) if rule is None else rule.when(~ok, F.lit(name))
    scored_at = F.coalesce(F.col("scored_at"), F.lit(ingest_time).cast("timestamp_ntz"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Joined here and not in the stream: Spark cannot cache a batch that comes sorted out of a stream's join.
        classified = (
            batch.join(loan_ids, F.col("loan_id") == F.col("_lid"), "left")
            .join(app_ids, F.col("applicant_id") == F.col("_aid"), "left")
            .select(*SCORE_COLUMNS, rule.alias("reject_rule"))
            .persist()
        )
        ok = classified.filter(F.col("reject_rule").isNull()).withColumn("scored_at", scored_at).select(*SCORE_COLUMNS)
        write_once(ok, f"{target}/batch={batch_id}")
        write_once(classified.filter(F.col("reject_rule").isNotNull()), f"{rejects}/batch={batch_id}")
        classified.unpersist()

    return (
        source.dropDuplicates(["score_id"]).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


# (spark, root) jobs: run a stream over the table and return the final result.

def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def stream_loan_load_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_loan_load")
    run_available(stream_loan_load(stream_table(spark, table_glob(root, "loans"), "loans"), out, ckpt))
    return spark.read.schema(SCHEMAS["loans"]).parquet(out)


def stream_repayment_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_repayment_dedup")
    src = stream_table(spark, table_glob(root, "repayments"), "repayments")
    run_available(stream_repayment_dedup(src, out, ckpt))
    return spark.read.schema(SCHEMAS["repayments"]).parquet(out)


def stream_repayment_counts_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_repayment_counts")
    src = stream_table(spark, table_glob(root, "repayments"), "repayments")
    run_available(stream_repayment_counts(src, out, ckpt))
    cur = read_current(spark, out, ["loan_id"])
    return cur.select("loan_id", "payments", "paid", "late", "missed",
                      F.col("amount_paid").cast("decimal(22,2)"), "last_due")


def stream_missed_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_missed_alerts")
    src = stream_table(spark, table_glob(root, "repayments"), "repayments")
    run_available(stream_missed_alerts(src, out, out.rsplit("/", 1)[0] + "/alerts", ckpt))
    return missed_loans(read_current(spark, out, ["loan_id", "due_date"]))


def stream_monthly_default_rate_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_monthly_default_rate")
    run_available(stream_monthly_default_rate(stream_table(spark, table_glob(root, "loans"), "loans"), out, ckpt))
    cur = read_current(spark, out, ["loan_month"])
    return cur.select("loan_month", "total_loans", "defaults",
                      pct("defaults", "total_loans").alias("default_rate_pct"))


def stream_score_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_score_ingest")
    loans = spark.read.schema(SCHEMAS["loans"]).parquet(table_path(root, "loans"))
    applicants = spark.read.schema(SCHEMAS["applicants"]).parquet(table_path(root, "applicants"))
    src = stream_table(spark, table_glob(root, "ml_scores"), "ml_scores")
    run_available(stream_score_ingest(src, loans, applicants, f"{base}/out", f"{base}/rejected",
                                      f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select(*SCORE_COLUMNS)


def stream_daily_collections_job(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_daily_collections")
    src = stream_table(spark, table_glob(root, "repayments"), "repayments")
    run_available(stream_daily_collections(src, out, ckpt))
    return daily_collections(spark, out)
