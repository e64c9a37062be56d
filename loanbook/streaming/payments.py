"""Streams over payments as they come in: counted, matched to their instalments, and watched for silence.

The clock of these streams is ``received_at``, the time at which a payment came
in. Spark keeps state for 60 days of it and forgets what is older, so state does
not grow with the life of the stream. What was emitted is not emitted again
after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.operators.rows import distinct_rows
from loanbook.session import run_dir
from loanbook.sources import read_table, write_once
from loanbook.streaming import run_available, stream_table, table_glob

WAIT_DAYS = 60
#: How far behind the newest payment a bank file may be and still count.
ALLOWED_DELAY = "2 days"


def _clock() -> Column:
    """``received_at`` in the type that Spark's watermarks need."""
    return F.col("received_at").cast("timestamp")


def stream_arrivals(payments: DataFrame, totals: str, set_aside: str, checkpoint: str) -> StreamingQuery:
    """Number and sum of payments by the day on which they came in.

    Each batch adds to ``totals``. Its other rows go to ``set_aside`` with
    their number of copies, for someone to look at: copies of counted payments,
    payments over ``ALLOWED_DELAY`` older than the newest one of earlier batches, and payments
    without a time. Every row that comes in is in one of the two.
    """
    rows = payments.select("repayment_id", "paid_date", "amount_paid", "received_at")
    # Spark forgets payments older than the delay, and from then on leaves out rows of that time.
    first = rows.where("received_at is not null").withColumn("paid_at", _clock()).withWatermark("paid_at", ALLOWED_DELAY) \
        .dropDuplicates(["repayment_id", "paid_at"]).drop("paid_at")
    both = rows.withColumn("counted", F.lit(0)).unionByName(first.withColumn("counted", F.lit(1)))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A counted payment is here twice: as it came in and as counted.
        kinds = batch.groupBy(*rows.columns).agg(F.sum("counted").alias("counted"), (F.count("*") - 2 * F.sum("counted")).alias("copies")).persist()
        write_once(kinds.where("copies > 0").drop("counted"), f"{set_aside}/batch={batch_id}")
        write_once(kinds.where("counted > 0").groupBy(F.to_date("received_at").alias("received_on")).agg(
            F.sum("counted").alias("payments"), F.sum("amount_paid").alias("collected")), f"{totals}/batch={batch_id}")
        kinds.unpersist()

    return both.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(availableNow=True).start()


def arrivals_by_day(spark: SparkSession, totals: str, set_aside: str) -> DataFrame:
    """(received_on, payments, collected, set_aside) over all batches of ``stream_arrivals``."""
    counted = spark.read.parquet(totals).select("received_on", "payments", "collected", F.lit(0).cast("long").alias("copies"))
    others = spark.read.parquet(set_aside).select(F.to_date("received_at").alias("received_on"), "copies")
    return counted.unionByName(others, allowMissingColumns=True).groupBy("received_on").agg(
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.sum("collected").cast("decimal(22,2)").alias("collected"),
        F.sum("copies").alias("set_aside"))


def stream_payment_matching(instalments: DataFrame, payments: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Match payments to instalments with the same repayment_id that arrive within ``WAIT_DAYS`` of each other.

    An instalment arrives on its due date. Rows of either side without a match
    come out once the wait is over: 'unpaid' or 'no instalment'. Copies count once.

    The newest payment sets the time. Each batch meets the rows that still waited
    after the one before and leaves those that wait now for the next, in tables
    under ``checkpoint``. A row that comes in after its wait is over cannot be
    told from a copy and is left out.
    """
    wait = F.expr(f"INTERVAL {WAIT_DAYS} DAYS")
    due = instalments.select("repayment_id", F.col("due_date").cast("timestamp_ntz").alias("at"), F.col("amount_due").alias("amount"), F.lit(True).alias("is_due"))
    paid = payments.select("repayment_id", F.col("received_at").alias("at"), F.col("amount_paid").alias("amount"), F.lit(False).alias("is_due"))

    def waits(at: Column, now: dt.datetime | None) -> Column:
        return F.lit(True) if now is None else at + wait >= F.lit(now).cast("timestamp_ntz")

    def newest(rows: DataFrame) -> dt.datetime | None:
        return rows.where("not is_due").agg(F.max("at")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("at is not null").withColumns({"known": F.lit(False), "met": F.lit(False)})
        if batch_id:
            waiting = batch.sparkSession.read.parquet(f"{checkpoint}/waiting/batch={batch_id - 1}")
            rows = rows.where(waits(F.col("at"), newest(waiting))).unionByName(waiting)
        now = newest(rows)

        def side(rows: DataFrame, of: str, name: str) -> DataFrame:
            once = rows.where(of).repartition("repayment_id").groupBy("repayment_id", "at").agg(
                F.min("amount").alias("amount"), F.max("known").alias("known"), F.max("met").alias("met"))
            return once.select(*[F.col(c).alias(f"{name}_{c}") for c in once.columns])

        near = F.expr("due_repayment_id = paid_repayment_id") & (F.col("paid_at") >= F.col("due_at") - wait) & (F.col("paid_at") <= F.col("due_at") + wait)

        def meet(rows: DataFrame) -> DataFrame:
            return side(rows, "is_due", "due").join(side(rows, "not is_due", "paid"), near, "full_outer")

        # A pair of rows that both waited before was reported then.
        news = F.expr("due_at is not null and paid_at is not null and not (due_known and paid_known)")             | F.expr("(due_at is null and not paid_met) or (paid_at is null and not due_met)") & ~waits(F.coalesce("due_at", "paid_at"), now)
        outcome = F.when(F.col("paid_at").isNull(), "unpaid").when(F.col("due_at").isNull(), "no instalment").otherwise("matched")
        write_once(meet(rows).where(news).select(
            F.coalesce("due_repayment_id", "paid_repayment_id").alias("repayment_id"), outcome.alias("outcome"), F.to_date("due_at").alias("due_date"),
            F.col("due_amount").alias("amount_due"), F.col("paid_at").alias("received_at"), F.col("paid_amount").alias("amount_paid")), f"{target}/batch={batch_id}")

        # What waiting rows may have met is at most one more wait old.
        recent = meet(rows.where(waits(F.col("at") + wait, now)))

        def left(name: str, other: str) -> Column:
            return F.struct(*[F.col(f"{name}_{c}").alias(c) for c in ("repayment_id", "at", "amount")], F.lit(name == "due").alias("is_due"),
                            F.lit(True).alias("known"), (F.col(f"{name}_met") | F.col(f"{other}_at").isNotNull()).alias("met"))

        waiting = recent.select(F.inline(F.array(left("due", "paid"), left("paid", "due")))).where(F.col("at").isNotNull() & waits(F.col("at"), now))
        write_once(waiting, f"{checkpoint}/waiting/batch={batch_id}")

    return due.unionByName(paid).writeStream.option("checkpointLocation", checkpoint)         .foreachBatch(write).trigger(availableNow=True).start()


def stream_silent_loans(payments: DataFrame, repayments: DataFrame, alerts: str, checkpoint: str) -> StreamingQuery:
    """One alert for each time that a loan falls silent: ``WAIT_DAYS`` without a payment while instalments fall due.

    Payments of a loan that follow each other within the wait form one session.
    The alert is due when a session ends, whether or not the loan ever pays
    again. ``repayments`` tells the loan of each payment and its due dates.
    """
    rows = distinct_rows(repayments, "repayment_id")
    # A payment exactly at the end of the wait still belongs to the session.
    session = F.session_window("paid_at", f"{WAIT_DAYS} days 1 millisecond")
    silences = payments.select("repayment_id", "received_at", _clock().alias("paid_at")).withWatermark("paid_at", "0 seconds") \
        .join(rows.select("repayment_id", "loan_id").distinct(), "repayment_id") \
        .groupBy("loan_id", session).agg(F.max("received_at").alias("silent_since")) \
        .select("loan_id", "silent_since", (F.col("silent_since") + F.expr(f"INTERVAL {WAIT_DAYS} DAYS")).alias("alert_at"))
    dues = rows.groupBy("loan_id", "due_date").agg(F.count(F.lit(1)).alias("due"))

    def write(batch: DataFrame, batch_id: int) -> None:
        falls_due = (F.col("due_date") > F.to_date("silent_since")) & (F.col("due_date") <= F.to_date("alert_at"))
        alerted = batch.join(dues, "loan_id").where(falls_due).groupBy("loan_id", "silent_since", "alert_at").agg(F.sum("due").alias("instalments_due"))
        write_once(alerted, f"{alerts}/batch={batch_id}")

    return silences.writeStream.outputMode("append").option("checkpointLocation", checkpoint) \
        .foreachBatch(write).trigger(availableNow=True).start()


# (spark, root) jobs.

def payments_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """What came in on each day, and how many rows were set aside."""
    base = run_dir(spark, "stream_payments_by_arrival")
    payments = stream_table(spark, table_glob(root, "payment_feed"), "payment_feed")
    run_available(stream_arrivals(payments, f"{base}/totals", f"{base}/set_aside", f"{base}/checkpoint"))
    return arrivals_by_day(spark, f"{base}/totals", f"{base}/set_aside")


def payment_matching(spark: SparkSession, root: str) -> DataFrame:
    """Payments from 2022 on and the instalments due since then, matched as both arrive."""
    base = run_dir(spark, "stream_payment_matching")
    instalments = stream_table(spark, table_glob(root, "repayments"), "repayments").where("due_date >= '2022-01-01'")
    run_available(stream_payment_matching(instalments, stream_table(spark, table_glob(root, "payment_feed"), "payment_feed"), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").drop("batch")


def silent_loans(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "stream_silent_loans")
    payments = stream_table(spark, table_glob(root, "payment_feed"), "payment_feed")
    run_available(stream_silent_loans(payments, read_table(spark, root, "repayments"), f"{base}/alerts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/alerts").drop("batch")
