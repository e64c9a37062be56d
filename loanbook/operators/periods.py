"""Figures for any period of whole months from stored monthly summaries.

Distinct counts and medians of months do not add up, but sketches of them do.
One row for each month holds a HyperLogLog sketch of its borrowers and a KLL
sketch of its loan amounts. A period merges the rows of its months, so a
borrower with loans in several of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import first_of_month
from loanbook.operators.rows import distinct_rows
from loanbook.sources import path_exists

#: log2 of the HyperLogLog registers: a standard error of 0.65%.
REGISTERS = 14
#: KLL size: ranks are off by about 0.5% of the rows.
KLL_SIZE = 600


def month_summaries(loans: DataFrame) -> DataFrame:
    """(month, applications, borrowers, amounts): one row for each month, the last two as sketches."""
    return distinct_rows(loans, "loan_id").groupBy(first_of_month("application_date").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.hll_sketch_agg("applicant_id", F.lit(REGISTERS)).alias("borrowers"),
        F.kll_sketch_agg_bigint((F.col("loan_amount") * 100).cast("long"), F.lit(KLL_SIZE)).alias("amounts"),
        F.count("loan_amount").alias("with_amount"),
    )


def store_summaries(loans: DataFrame, target: str) -> None:
    """Add the summaries of months that ``target`` lacks; those already there are not touched."""
    spark, new = loans.sparkSession, month_summaries(loans)
    if path_exists(spark, target):
        new = new.join(spark.read.parquet(target).select("month"), "month", "left_anti")
    new.write.mode("append").parquet(target)


def any_period(spark: SparkSession, target: str) -> DataFrame:
    """(from_month, to_month, applications, borrowers, median_amount) for every pair of stored months.

    Rows grow with the calendar, not with the number of loans.
    """
    months = spark.read.parquet(target)
    bounds = months.select(F.col("month").alias("from_month")).join(months.select(F.col("month").alias("to_month")), F.expr("from_month <= to_month"))
    return bounds.repartition("from_month", "to_month").join(months, F.expr("month between from_month and to_month")) \
        .groupBy("from_month", "to_month").agg(
            F.sum("applications").alias("applications"),
            F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"),
            F.when(F.sum("with_amount") > 0, (F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("amounts"), F.lit(0.5)) / 100).cast("decimal(12,2)")).alias("median_amount"),
        )
