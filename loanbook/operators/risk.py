"""Credit risk of the whole book: survival curves, the distribution of losses, learned score bands.

Loans are first reduced to small tables whose size is bounded by the calendar,
the scorecard's steps or the range of scores, not by the number of loans. The
statistics are computed from these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import count_where, status_key
from loanbook.operators.reports import defaulted, rule_probability_latest_pull
from loanbook.operators.rows import distinct_rows, latest_pull

LAST_MONTH = 120


def not_denied(loans: DataFrame) -> DataFrame:
    """Distinct loans whose status is not exactly 'Denied'; those without a status stay."""
    return distinct_rows(loans, "loan_id").where("loan_status is null or loan_status != 'Denied'")


# Survival.

def time_to_default(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by loan type and month on book.

    A defaulted loan ends in the month of its first missed instalment. Any
    other loan drops out undefaulted after the last month with an instalment.
    """
    missed = F.coalesce(status_key("payment_status") == "missed", F.lit(False))
    # One row for each loan and due date: bounded by the calendar for a loan with very many instalments.
    dues = repayments.groupBy("loan_id", "due_date").agg(F.max(missed).alias("missed"))
    book = not_denied(loans).select("loan_id", "loan_type", "application_date", defaulted().alias("defaulted"))
    month = F.floor(F.datediff("due_date", "application_date") / 30).cast("int")
    watched = dues.join(book, "loan_id").withColumn("month", month).where(F.col("month").between(1, LAST_MONTH)) \
        .groupBy("loan_id", "loan_type", "defaulted").agg(F.min(F.when(F.col("missed") & F.col("defaulted"), F.col("month"))).alias("failed"), F.max("month").alias("last"))
    ends = watched.groupBy("loan_type", F.coalesce("failed", "last").alias("month_on_book")) \
        .agg(F.count(F.lit(1)).alias("ended"), F.count("failed").alias("defaults"))
    # From here on at most LAST_MONTH rows for each loan type.
    months = ends.groupBy("loan_type").agg(F.max("month_on_book").alias("last")) \
        .select("loan_type", F.explode(F.sequence(F.lit(1), "last")).alias("month_on_book"))
    by_type = Window.partitionBy("loan_type").orderBy("month_on_book")
    still = by_type.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = months.join(ends, ["loan_type", "month_on_book"], "left").fillna(0, ["ended", "defaults"]) \
        .withColumn("at_risk", F.sum("ended").over(still))
    return filled.select("loan_type", "month_on_book", "at_risk", "defaults",
                         F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_type.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


# Losses.

LEVELS = (0.5, 0.9, 0.99, 0.999)
#: Amounts whose logarithms differ by less than this share a band.
BAND = 0.004
#: Smoothing of the total loss, as a share of its mean; far below the precision of a quantile that matters.
SMOOTHING = 0.001
#: Up to so many loans, losses are combined one by one.
FEW = 300


def _combined(p: np.ndarray, amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Possible total losses in order, and their probabilities; totals closer than 1 in 20,000 are merged."""
    totals, chance = np.zeros(1), np.ones(1)
    for own, loss in zip(p, amount, strict=True):
        totals, chance = np.concatenate([totals, totals + loss]), np.concatenate([chance * (1 - own), chance * own])
        cell = np.where(totals > 0, np.floor(np.log(np.maximum(totals, 1e-9)) * 20_000), -1e18)
        _, place = np.unique(cell, return_inverse=True)
        together = np.bincount(place, chance)
        totals, chance = np.bincount(place, chance * totals) / np.maximum(together, 1e-300), together
    return totals, chance


def loss_quantiles(p: np.ndarray, amount: np.ndarray, loans: np.ndarray, levels: tuple[float, ...] = LEVELS) -> list[float]:
    """Quantiles of the total loss of independent loans; each row stands for ``loans`` equal ones.

    A few loans are combined one by one. Of many, the characteristic function
    of the total is a product over rows; a Fourier series turns it into the
    distribution function.
    """
    if loans.sum() <= FEW:
        totals, chance = _combined(np.repeat(p, loans), np.repeat(amount, loans))
        return [float(totals[min(np.searchsorted(np.cumsum(chance), q - 1e-12), len(totals) - 1)]) for q in levels]
    mean, deviation = float((loans * p * amount).sum()), float(np.sqrt((loans * p * (1 - p) * amount**2).sum()))
    blur = SMOOTHING * mean
    low, high = -8 * blur, min(float((loans * amount).sum()), mean + 12 * deviation + float(amount.max())) + 8 * blur
    w = 2 * np.pi / (high - low) * np.arange(1, int(7 * (high - low) / (2 * np.pi * blur)) + 2)
    log_phi = -0.5 * (w * blur) ** 2 + 0j
    rows = max(1, 4_000_000 // len(w))
    for i in range(0, len(p), rows):
        a, q, n = (x[i:i + rows, None] for x in (amount, p, loans))
        log_phi += (n * np.log(1 - q + q * np.exp(1j * a * w))).sum(axis=0)
    phi = np.exp(log_phi)

    def below(x: float) -> float:
        return (x - low) / (high - low) + 2 / (high - low) * float((phi * (np.exp(-1j * w * low) - np.exp(-1j * w * x)) / (1j * w)).real.sum())

    out = []
    for level in levels:
        a, b = (out[-1] if out else 0.0), high
        while b - a > 1e-5 * b:
            a, b = (a, (a + b) / 2) if below((a + b) / 2) >= level else ((a + b) / 2, b)
        out.append(b)
    return out


def portfolio_loss_distribution(loans: DataFrame, applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Expected total default loss and its quantiles, by loan type and for the whole book (NULL).

    Loans are reduced to counts by probability, in hundredths, and band of amount.
    """
    rows = rule_probability_latest_pull(loans, applicants, bureau).where("loan_amount > 0") \
        .withColumn("band", F.floor(F.log("loan_amount") / BAND).cast("int"))
    cells = rows.groupBy("loan_type", "pd_h", "band").agg(F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").cast("decimal(38,2)").alias("amount"))
    both = cells.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("loan_type", F.when(~F.col("whole"), F.col("loan_type"))) \
        .groupBy("whole", "loan_type", "pd_h", "band").agg(F.sum("loans").alias("loans"), F.sum("amount").cast("decimal(38,2)").alias("amount"))

    def quantiles(group: pd.DataFrame) -> pd.DataFrame:
        n = group["loans"].to_numpy(np.int64)
        found = loss_quantiles(group["pd_h"].to_numpy(float) / 100, group["amount"].to_numpy(float) / n, n)
        exact = sum(int(p) * amount for p, amount in zip(group["pd_h"], group["amount"], strict=True)) / 100
        return pd.DataFrame({"loan_type": group["loan_type"].iloc[0], "level": LEVELS, "loans": n.sum(), "expected_loss": float(exact), "loss_quantile": found})

    return both.groupBy("whole", "loan_type").applyInPandas(quantiles, "loan_type string, level double, loans long, expected_loss double, loss_quantile double") \
        .withColumn("level", F.col("level").cast("decimal(4,3)"))


# Score bands.

def pooled(rows: list[tuple[int, int, int]]) -> list[list[int]]:
    """Pool adjacent violators: (score, loans, defaults) by score into [lowest, highest, loans, defaults].

    Neighbours merge until the default rate strictly falls as the score rises.
    """
    bands: list[list[int]] = []
    for score, n, d in rows:
        bands.append([score, score, n, d])
        while len(bands) > 1 and bands[-2][3] * bands[-1][2] <= bands[-1][3] * bands[-2][2]:
            _, high, n, d = bands.pop()
            bands[-1] = [bands[-1][0], high, bands[-1][2] + n, bands[-1][3] + d]
    return bands


def learned_score_bands(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Score bands with the closest fit to observed defaults among all whose default rate never rises with the score."""
    per_applicant = not_denied(loans).groupBy("applicant_id").agg(F.count(F.lit(1)).alias("loans"), count_where(defaulted()).alias("defaults"))
    score = F.greatest(F.least("credit_score", F.lit(900)), F.lit(300))
    scored = latest_pull(bureau).where("credit_score is not null").select("applicant_id", score.alias("score"))
    counts = per_applicant.join(scored, "applicant_id").groupBy("score").agg(F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(tuple(map(int, r)) for frame in frames for r in frame.itertuples(index=False, name=None))
        yield pd.DataFrame(pooled(rows), columns=["min_score", "max_score", "loans", "defaults"])

    # At most 601 scores.
    bands = counts.coalesce(1).mapInPandas(fit, "min_score int, max_score int, loans long, defaults long")
    return bands.withColumn("default_rate", F.col("defaults") / F.col("loans"))
