"""External default scores: ingest under the score table's declared rules, and analysis.

A score row is accepted only when it satisfies every column rule of the
score table and both its references resolve. Rejected rows keep the first
rule they break, so a feed owner can see why.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import half_up_int, half_up_quotient
from loanbook.operators.reports import rule_probability_latest_pull
from loanbook.operators.rows import distinct_rows
from loanbook.schema import DOMAINS, SCHEMAS

DEFAULT_INGEST_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
SCORE_COLUMNS = [f.name for f in SCHEMAS["ml_scores"].fields]
MAX_MODEL_VERSION = 20


def _in_unit_interval(c: Column) -> Column:
    return c.between(F.lit(0).cast("decimal(5,4)"), F.lit(1).cast("decimal(5,4)"))


def score_rules() -> list[tuple[str, Column]]:
    """Column rules of an accepted score row, in the order they are reported."""
    return [
        ("probability_out_of_range", _in_unit_interval(F.col("default_probability"))),
        ("unknown_risk_tier", F.col("risk_tier").isin(*DOMAINS[("ml_scores", "risk_tier")])),
        ("model_version_too_long", F.char_length("model_version") <= MAX_MODEL_VERSION),
    ]


def classify_scores(rows: DataFrame, loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Add ``reject_rule`` (NULL when accepted) to score rows.

    ``rows`` must already be distinct. A score_id carried by two different
    rows rejects all of them; loan and applicant references must resolve.
    """
    variants = rows.groupBy("score_id").agg(F.count(F.lit(1)).alias("_variants"))
    loan_ids = loans.select(F.col("loan_id").alias("_lid")).distinct().withColumn("_loan_ok", F.lit(True))
    applicant_ids = (
        applicants.select(F.col("applicant_id").alias("_aid")).distinct().withColumn("_app_ok", F.lit(True))
    )
    joined = (
        rows.join(variants, "score_id", "left")
        .join(loan_ids, F.col("loan_id") == F.col("_lid"), "left")
        .join(applicant_ids, F.col("applicant_id") == F.col("_aid"), "left")
    )
    checks = [(name, F.coalesce(ok, F.lit(False))) for name, ok in score_rules()]
    checks += [
        ("unknown_loan", F.coalesce(F.col("_loan_ok"), F.lit(False))),
        ("unknown_applicant", F.coalesce(F.col("_app_ok"), F.lit(False))),
        ("duplicate_score_id", F.coalesce(F.col("_variants") == 1, F.lit(False))),
    ]
    rule = None
    for name, ok in checks:
        rule = F.when(~ok, F.lit(name)) if rule is None else rule.when(~ok, F.lit(name))
    return joined.select(*SCORE_COLUMNS, rule.alias("reject_rule"))


def score_ingest(
    scores: DataFrame,
    loans: DataFrame,
    applicants: DataFrame,
    ingest_time: dt.datetime = DEFAULT_INGEST_TIME,
) -> tuple[DataFrame, DataFrame]:
    """Accepted score rows (NULL ``scored_at`` set to ``ingest_time``) and rejected ones.

    Returns ``(accepted, rejected)``; ``rejected`` has a ``reject_rule`` column.
    """
    classified = classify_scores(distinct_rows(scores, "score_id"), loans, applicants)
    scored_at = F.coalesce(F.col("scored_at"), F.lit(ingest_time).cast("timestamp_ntz"))
    accepted = classified.filter(F.col("reject_rule").isNull()).withColumn("scored_at", scored_at).select(
        *SCORE_COLUMNS
    )
    rejected = classified.filter(F.col("reject_rule").isNotNull())
    return accepted, rejected


def latest_score_per_loan(accepted: DataFrame) -> DataFrame:
    """Each loan's most recent accepted score: latest scored_at, then largest score_id."""
    latest = F.max(F.struct("scored_at", "score_id", "applicant_id", "default_probability",
                            "risk_tier", "model_version"))
    return accepted.groupBy("loan_id").agg(latest.alias("_s")).select(
        "loan_id", "_s.score_id", "_s.applicant_id", "_s.default_probability",
        "_s.risk_tier", "_s.model_version", "_s.scored_at",
    )


def _valid_model_rows(scores: DataFrame) -> DataFrame:
    return distinct_rows(scores, "score_id").filter(_in_unit_interval(F.col("default_probability")))


def model_calibration(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Mean model probability against observed default rate by model version and tier."""
    per_loan = _valid_model_rows(scores).groupBy("loan_id", "model_version", "risk_tier").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("default_probability") * 10_000).cast("decimal(38,0)")).alias("_p"),
    )
    flags = distinct_rows(loans, "loan_id").select("loan_id", "default_flag")
    joined = per_loan.join(flags, "loan_id")
    g = joined.groupBy("model_version", "risk_tier").agg(
        F.sum("_n").alias("scores"),
        F.sum("_p").alias("_p"),
        F.sum(F.when(F.col("default_flag") == F.lit(True), F.col("_n")).otherwise(0)).alias("_d"),
    )
    avg_units = half_up_int(F.col("_p"), F.col("scores"))  # probability in 1e-4
    observed_h = half_up_int(F.col("_d") * 10_000, F.col("scores"))  # percent in 1e-2
    return g.select(
        "model_version",
        "risk_tier",
        "scores",
        (avg_units.cast("double") / 10_000).alias("avg_probability"),
        (observed_h.cast("double") / 100).alias("observed_default_pct"),
        ((observed_h - avg_units).cast("double") / 100).alias("gap_pct"),
    )


def rule_vs_model_comparison(scores: DataFrame, loans: DataFrame, applicants: DataFrame,
                             bureau: DataFrame) -> DataFrame:
    """Model probabilities against the scorecard, per model version."""
    rule = rule_probability_latest_pull(loans, applicants, bureau).select("loan_id", "pd_h")
    model = _valid_model_rows(scores).select(
        "loan_id", "model_version", (F.col("default_probability") * 10_000).cast("long").alias("_m")
    )
    pairs = model.join(rule, "loan_id").withColumn("_r", F.col("pd_h") * 100)
    g = pairs.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_r").alias("_r"),
        F.sum("_m").alias("_m"),
        F.sum(F.abs(F.col("_m") - F.col("_r"))).alias("_d"),
        F.count_if(F.col("_m") > F.col("_r")).alias("model_higher"),
    )
    return g.select(
        "model_version",
        "pairs",
        half_up_quotient("_r", "pairs", 4, scale=4).alias("avg_rule"),
        half_up_quotient("_m", "pairs", 4, scale=4).alias("avg_model"),
        half_up_quotient("_d", "pairs", 4, scale=4).alias("mean_abs_diff"),
        "model_higher",
    )


LEAST_SHARE = 0.0001


def score_drift(scores: DataFrame) -> DataFrame:
    """Population stability index of each model's risk tiers, per quarter, against its first year.

    A share below ``LEAST_SHARE`` counts as that, so that an empty tier keeps
    the index finite. Windows run over one row per model and quarter.
    """
    tiers = DOMAINS[("ml_scores", "risk_tier")]
    counts = (
        distinct_rows(scores, "score_id")
        .filter(F.col("scored_at").isNotNull() & F.col("risk_tier").isin(*tiers))
        .groupBy("model_version", F.trunc("scored_at", "quarter").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("scores"),
             *[F.count_if(F.col("risk_tier") == t).alias(f"_n{i}") for i, t in enumerate(tiers)])
    )
    model = Window.partitionBy("model_version")
    based = counts.withColumn("_base", F.year("quarter") == F.min(F.year("quarter")).over(model))

    def share(part: Column, whole: Column) -> Column:
        return F.greatest(part / whole, F.lit(LEAST_SHARE))

    def in_base(c: str) -> Column:
        return F.sum(F.when(F.col("_base"), F.col(c))).over(model)

    psi = F.lit(0.0)
    for i in range(len(tiers)):
        s, b = share(F.col(f"_n{i}"), F.col("scores")), share(in_base(f"_n{i}"), in_base("scores"))
        psi = psi + (s - b) * F.log(s / b)
    return based.select("model_version", "quarter", "scores", psi.alias("psi"))


__all__ = [
    "classify_scores",
    "latest_score_per_loan",
    "model_calibration",
    "rule_vs_model_comparison",
    "score_drift",
    "score_ingest",
]
