"""Stratified audit sampling of loans, an exact count per officer.

Each loan gets a uniform pseudo-random key from a seeded hash of its id, and
an officer's sample is the k loans with the smallest keys, where
k = max(1, ceil(fraction·m)) for a book of m loans. The k smallest of iid
uniform keys are a uniformly random k-subset, and the same seed always
picks the same loans.

Ranking a whole book in one window would put the largest officer's book in
one task. Instead only candidates below a per-officer key threshold are
ranked; the threshold admits k plus a wide margin in expectation, and any
officer whose candidates fall short of k is ranked over its whole book, so
the result is exact either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir

TWO_63 = float(2 ** 63)


def _uniform_key(seed: int):
    # xxhash64 is uniform over signed 64-bit values; map it to [0, 1).
    return (F.xxhash64(F.lit(seed), F.col("loan_id")).cast("double") + TWO_63) / (2 * TWO_63)


def audit_sample(loans: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of each officer's distinct loans, at least one each."""
    ids = loans.select("loan_id", "officer_id").distinct().withColumn("_u", _uniform_key(seed))
    sizes = ids.groupBy("officer_id").agg(F.count(F.lit(1)).alias("_m")).withColumn(
        "_k", F.greatest(F.lit(1), F.ceil(F.col("_m") * fraction)).cast("long")
    )
    # Admit k + 8·sqrt(k) + 16 keys in expectation; shortfalls are handled below.
    sizes = sizes.withColumn(
        "_t", F.least(F.lit(1.0), (F.col("_k") + 8 * F.sqrt("_k") + 16) / F.col("_m"))
    )
    admitted = F.col("_u") <= F.col("_t")
    # Counted over every loan, so an officer with no candidate at all is short too.
    shortfall = (
        ids.join(sizes, "officer_id")
        .groupBy("officer_id")
        .agg(F.count_if(admitted).alias("_c"))
    )
    # One row per officer id, unknown ids included. Kept as a table, so that
    # Spark chooses the join by its true size.
    checkpoint_dir(loans.sparkSession)
    officers = sizes.join(shortfall, "officer_id").withColumn("_short", F.col("_c") < F.col("_k")).checkpoint()
    cand = ids.join(officers, "officer_id").filter(admitted | F.col("_short"))
    order = Window.partitionBy("officer_id").orderBy("_u", "loan_id")
    ranked = cand.withColumn("_r", F.row_number().over(order))
    return ranked.filter(F.col("_r") <= F.col("_k")).select("loan_id", "officer_id")
