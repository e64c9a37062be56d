"""Portfolio reports: default rates by segment, band, officer, month and more.

Reports read base tables; a replayed loan row counts once. Rates are
rounded half away from zero from exact quotients of counts and cents.

Plans push aggregation below joins wherever the grouping allows it: loans
are first reduced per join key (applicant, officer, loan), then joined to
the dimension, then rolled up. That keeps a heavily skewed key (one
applicant or officer holding a large share of loans) from becoming one huge
join task, and shrinks what every join shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import (
    count_where,
    credit_band_report,
    first_of_month,
    half_up_int,
    half_up_quotient,
    income_band_strict,
    pct,
    status_key,
    tidy_text,
)
from loanbook.operators.rows import distinct_rows, latest_pull
from loanbook.operators.rules import rate_range, scorecard_hundredths

def defaulted() -> F.Column:
    """The loan defaulted; a NULL flag counts as not defaulted."""
    return F.coalesce(F.col("default_flag"), F.lit(False))


def _cents(c: str) -> F.Column:
    return (F.col(c) * 100).cast("decimal(38,0)")


def approved_loans(loans: DataFrame) -> DataFrame:
    """Distinct loans whose status is present and not exactly 'Denied'."""
    d = distinct_rows(loans, "loan_id")
    return d.filter(F.col("loan_status").isNotNull() & (F.col("loan_status") != "Denied"))


def default_rate_by_segment(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Default rate and mean amount by loan type and income band, denied included."""
    per_applicant = (
        distinct_rows(loans, "loan_id")
        .groupBy("applicant_id", "loan_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(defaulted()).alias("d"),
            F.sum(_cents("loan_amount")).alias("amt"),
            F.count("loan_amount").alias("amt_n"),
        )
    )
    joined = per_applicant.join(applicants.select("applicant_id", "annual_income"), "applicant_id")
    out = joined.groupBy("loan_type", income_band_strict("annual_income").alias("income_band")).agg(
        F.sum("n").alias("total_loans"),
        F.sum("d").alias("total_defaults"),
        F.sum("amt").alias("amt"),
        F.sum("amt_n").alias("amt_n"),
    )
    return out.select(
        "loan_type",
        "income_band",
        "total_loans",
        "total_defaults",
        pct("total_defaults", "total_loans").alias("default_rate_pct"),
        half_up_quotient("amt", "amt_n", 2, scale=2).alias("avg_loan_amount"),
    ).orderBy(F.desc("default_rate_pct"), "loan_type", "income_band")


def credit_band_analysis(loans: DataFrame, bureau: DataFrame) -> DataFrame:
    """Default rate by credit band, with running and cumulative share of defaults.

    Every pull of an applicant makes a row, so two pulls count a loan twice.
    """
    per_applicant = (
        distinct_rows(loans, "loan_id")
        .groupBy("applicant_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(defaulted()).alias("d"),
            F.sum(_cents("interest_rate")).alias("rate"),
            F.count("interest_rate").alias("rate_n"),
        )
    )
    joined = per_applicant.join(bureau.select("applicant_id", "credit_score"), "applicant_id")
    bands = joined.groupBy(credit_band_report("credit_score").alias("credit_band")).agg(
        F.sum("n").alias("total_loans"),
        F.sum("d").alias("defaults"),
        F.sum("rate").alias("rate"),
        F.sum("rate_n").alias("rate_n"),
    )
    # At most five rows remain, so the unpartitioned windows are cheap.
    running = F.sum("defaults").over(Window.orderBy("credit_band"))
    overall = F.sum("defaults").over(Window.partitionBy())
    return bands.select(
        "credit_band",
        "total_loans",
        "defaults",
        pct("defaults", "total_loans").alias("default_rate_pct"),
        half_up_quotient("rate", "rate_n", 2, scale=2).alias("avg_interest_rate"),
        running.alias("running_total_defaults"),
        pct(running, overall).alias("cumulative_default_pct"),
    ).orderBy("credit_band")


def _officer_book(loans: DataFrame) -> DataFrame:
    return approved_loans(loans).groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(defaulted()).alias("d"),
        F.sum(_cents("loan_amount")).alias("amt"),
        F.count("loan_amount").alias("amt_n"),
        F.sum(_cents("interest_rate")).alias("rate"),
        F.count("interest_rate").alias("rate_n"),
    )


def officer_performance(loans: DataFrame, officers: DataFrame) -> DataFrame:
    """Each officer's approved book and default rate, ranked within region.

    The rank is on the rounded rate, with gaps after ties.
    """
    book = _officer_book(loans).join(
        officers.select("officer_id", F.col("full_name").alias("officer_name"), "region"), "officer_id"
    )
    stats = book.select(
        "officer_name",
        "region",
        F.col("n").alias("total_approved"),
        F.col("d").alias("defaults"),
        pct("d", "n").alias("default_rate_pct"),
        half_up_quotient("amt", "amt_n", 2, scale=2).alias("avg_loan_size"),
        half_up_quotient("rate", "rate_n", 2, scale=2).alias("avg_interest_rate"),
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("default_rate_pct")))
    return stats.withColumn("risk_rank_in_region", rank.cast("int")).orderBy(
        "region", "risk_rank_in_region", "officer_name"
    )


def default_rate_by_region(loans: DataFrame, officers: DataFrame) -> DataFrame:
    """Approved-book default rate by region and branch, with subtotals and a total."""
    book = _officer_book(loans).join(
        officers.select(
            "officer_id", tidy_text("region").alias("region"), tidy_text("branch").alias("branch")
        ),
        "officer_id",
    )
    rolled = book.rollup("region", "branch").agg(F.sum("n").alias("loans"), F.sum("d").alias("defaults"))
    return rolled.select(
        "region", "branch", "loans", "defaults", pct("defaults", "loans").alias("default_rate_pct")
    ).orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("branch"))


def repayment_behavior(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Mean paid, late and missed instalments per loan, by loan type and default flag.

    Repayments are reduced to one row per loan before the join; the missed
    rate is rounded per loan, then averaged.
    """
    status = F.col("payment_status")
    per_loan = (
        distinct_rows(repayments, "repayment_id")
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            count_where(status == "Paid").alias("on_time"),
            count_where(status == "Late").alias("late"),
            count_where(status == "Missed").alias("missed"),
        )
    )
    joined = distinct_rows(loans, "loan_id").select("loan_id", "loan_type", "default_flag").join(
        per_loan, "loan_id"
    )
    rate_h = half_up_int(F.col("missed") * 10_000, F.col("payments"))
    grouped = joined.withColumn("rate_h", rate_h).groupBy("loan_type", "default_flag").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("payments").alias("p"),
        F.sum("on_time").alias("o"),
        F.sum("late").alias("l"),
        F.sum("missed").alias("m"),
        F.sum("rate_h").alias("r"),
    )
    return grouped.select(
        "loan_type",
        "default_flag",
        "loan_count",
        half_up_quotient("p", "loan_count", 1).alias("avg_payments_made"),
        half_up_quotient("o", "loan_count", 1).alias("avg_on_time"),
        half_up_quotient("l", "loan_count", 1).alias("avg_late"),
        half_up_quotient("m", "loan_count", 1).alias("avg_missed"),
        half_up_quotient("r", "loan_count", 2, scale=2).alias("avg_missed_rate_pct"),
    ).orderBy("loan_type", F.desc_nulls_last("default_flag"))


def monthly_default_counts(loans: DataFrame) -> DataFrame:
    return loans.groupBy(first_of_month("application_date").alias("loan_month")).agg(
        F.count(F.lit(1)).alias("total_loans"), count_where(defaulted()).alias("defaults")
    )


def rolling_default_trend(loans: DataFrame) -> DataFrame:
    """Monthly default rate by application month and its three-row moving mean.

    Months without loans are skipped; the mean is over rounded monthly rates.
    """
    months = monthly_default_counts(distinct_rows(loans, "loan_id"))
    rate_h = half_up_int(F.col("defaults") * 10_000, F.col("total_loans"))
    frame = Window.orderBy("loan_month").rowsBetween(-2, 0)
    with_rate = months.withColumn("rate_h", rate_h)
    return with_rate.select(
        "loan_month",
        "total_loans",
        "defaults",
        (F.col("rate_h").cast("double") / 100).alias("default_rate_pct"),
        half_up_quotient(F.sum("rate_h").over(frame), F.count("rate_h").over(frame), 2, scale=2).alias(
            "rolling_3m_default_rate"
        ),
    ).orderBy("loan_month")


RISK_TIERS = ((4, "Very High"), (3, "High"), (2, "Medium"))


def risk_tier(flags: F.Column) -> F.Column:
    out = None
    for lo, label in RISK_TIERS:
        out = F.when(flags >= lo, label) if out is None else out.when(flags >= lo, label)
    return out.otherwise("Low")


def high_risk_applicants(applicants: DataFrame, bureau: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` riskiest (applicant, pull) records by five flags, with a global rank.

    The cut is a top-k (no global sort). The rank counts all candidates ahead
    of a row; it comes from a histogram of (flags, score), which is small
    whatever the table size, so no task ever holds all candidates.
    """
    joined = applicants.select("applicant_id", "full_name", "employment_type", "annual_income").join(
        bureau.select("applicant_id", "bureau_id", "credit_score", "total_existing_debt",
                      "missed_payments_count", "bankruptcies"),
        "applicant_id",
    )
    dti = half_up_quotient(_cents("total_existing_debt"), _cents("annual_income"), 4)
    flag_exprs = [
        F.col("credit_score") < 600,
        F.col("dti_ratio") > 0.4,
        F.col("missed_payments_count") > 2,
        F.col("bankruptcies") > 0,
        F.col("annual_income") < 300_000,
    ]
    flags = reduce(lambda a, b: a + b, [F.coalesce(e, F.lit(False)).cast("int") for e in flag_exprs])
    cand = joined.withColumn("dti_ratio", dti).withColumn("total_risk_flags", flags)
    top = cand.orderBy(
        F.desc("total_risk_flags"), F.asc_nulls_last("credit_score"), "applicant_id", "bureau_id"
    ).limit(n)
    hist = cand.groupBy("total_risk_flags", "credit_score").agg(F.count(F.lit(1)).alias("_c"))
    ahead = F.sum("_c").over(
        Window.orderBy(F.desc("total_risk_flags"), F.asc_nulls_last("credit_score")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    ranks = hist.select(
        F.col("total_risk_flags").alias("_f"),
        F.col("credit_score").alias("_s"),
        (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("overall_risk_rank"),
    )
    cond = (top["total_risk_flags"] == ranks["_f"]) & top["credit_score"].eqNullSafe(ranks["_s"])
    # ``top`` holds at most ``n`` rows, so it is the side to broadcast.
    return F.broadcast(top).join(ranks, cond).select(
        "applicant_id",
        "full_name",
        "employment_type",
        "annual_income",
        "credit_score",
        "dti_ratio",
        "missed_payments_count",
        "bankruptcies",
        "total_risk_flags",
        risk_tier(F.col("total_risk_flags")).alias("risk_tier"),
        "overall_risk_rank",
    ).orderBy("overall_risk_rank", "applicant_id", F.asc_nulls_last("credit_score"))


def table_row_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Stored rows of each named table: (tbl, row_count)."""
    frames = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("tbl"), "row_count")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def portfolio_default_rate(loans: DataFrame) -> DataFrame:
    """One row: total_loans, defaults, default_rate_pct; (0, NULL, NULL) when empty."""
    agg = distinct_rows(loans, "loan_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(defaulted().cast("long")).alias("defaults"),
    )
    return agg.select("total_loans", "defaults", pct("defaults", "total_loans").alias("default_rate_pct"))


def loan_preview(loans: DataFrame, applicants: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` joined loans with the smallest loan_id, with applicant name and income.

    The cut is taken first, over loans whose applicant exists (a semi-join
    that reads only the key), so names and incomes are joined for ``n`` rows.
    Applicant ids are unique, so this equals cutting the full join.
    """
    known = applicants.select("applicant_id")
    top = distinct_rows(loans, "loan_id").join(known, "applicant_id", "left_semi").orderBy("loan_id").limit(n)
    named = applicants.select("applicant_id", "full_name", "annual_income").join(
        F.broadcast(top), "applicant_id"
    )
    return named.orderBy("loan_id").select(
        "full_name", "annual_income", "loan_type", "loan_amount", "loan_status", "default_flag"
    )


SEQ_GROUPS = ("1", "2", "3")


def default_rate_by_loan_sequence(loans: DataFrame) -> DataFrame:
    """Default rate by the order of a loan among its applicant's loans: 1, 2, 3, 4+.

    Only each applicant's first three loans need a position. The filter on
    ``row_number`` lets Spark cut each applicant to three rows before the
    shuffle, so an applicant with a huge share of loans cannot swamp a task.
    Loans from the fourth on are the totals minus the first three.
    """
    d = distinct_rows(loans, "loan_id")
    order = Window.partitionBy("applicant_id").orderBy("application_date", "loan_id")
    early = (
        d.withColumn("seq", F.row_number().over(order))
        .filter(F.col("seq") <= len(SEQ_GROUPS))
        .groupBy(F.col("seq").cast("string").alias("seq_group"))
        .agg(F.count(F.lit(1)).alias("loans"), count_where(defaulted()).alias("defaults"))
    )
    # The 4+ row is all loans minus the first three of each applicant: the
    # totals plus the early counts with their signs flipped, summed.
    later = d.select(F.lit(1).alias("loans"), defaulted().cast("long").alias("defaults")).unionByName(
        early.select((-F.col("loans")).alias("loans"), (-F.col("defaults")).alias("defaults"))
    ).agg(F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))
    later = later.select(F.lit("4+").alias("seq_group"), "loans", "defaults")
    out = early.unionByName(later).filter(F.col("loans") > 0)
    return out.select(
        "seq_group",
        F.col("loans").cast("long").alias("loans"),
        F.col("defaults").cast("long").alias("defaults"),
        pct("defaults", "loans").alias("default_rate_pct"),
    ).orderBy("seq_group")


def applicant_exposure(loans: DataFrame, applicants: DataFrame) -> DataFrame:
    """Each applicant's borrowing: loans, amount, active, defaulted, denied, dates."""
    s = status_key("loan_status")
    per = distinct_rows(loans, "loan_id").groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("total_amount"),
        count_where(s == "approved").alias("active"),
        count_where(defaulted()).alias("defaulted"),
        count_where(s == "denied").alias("denied"),
        F.min("application_date").alias("first_application"),
        F.max("application_date").alias("last_application"),
    )
    return per.join(applicants.select("applicant_id"), "applicant_id", "left_semi").select(
        "applicant_id",
        "loans",
        F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
        "active",
        "defaulted",
        "denied",
        "first_application",
        "last_application",
    )


def approval_turnaround(loans: DataFrame) -> DataFrame:
    """Monthly decisions by loan type: denials and days from application to approval."""
    denied = F.coalesce(status_key("loan_status") == "denied", F.lit(False))
    days = F.when(~denied & F.col("approval_date").isNotNull(),
                  F.datediff("approval_date", "application_date"))
    g = distinct_rows(loans, "loan_id").groupBy(
        first_of_month("application_date").alias("loan_month"), "loan_type"
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        count_where(denied).alias("denied"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_days_n"),
        F.max(days).alias("max_days_to_approval"),
    )
    return g.select(
        "loan_month",
        "loan_type",
        "applications",
        "denied",
        pct("denied", "applications").alias("denial_pct"),
        half_up_quotient("_days", "_days_n", 2).alias("avg_days_to_approval"),
        F.col("max_days_to_approval").cast("int"),
    )


def affordability_by_band(enriched_loans: DataFrame) -> DataFrame:
    """Mean instalment-to-income ratio and share above 40% by income band and type."""
    rows = enriched_loans.filter(F.col("emi_to_income_ratio").isNotNull() & F.col("income_band").isNotNull())
    g = rows.groupBy("income_band", "loan_type").agg(
        F.count(F.lit(1)).alias("loans"),
        # Ratios have four places: summed as whole ten-thousandths, the mean is exact.
        F.sum(F.round(F.col("emi_to_income_ratio") * 10000).cast("long")).alias("_sum"),
        count_where(F.col("emi_to_income_ratio") > 0.4).alias("_over"),
    )
    return g.select(
        "income_band",
        "loan_type",
        "loans",
        half_up_quotient("_sum", "loans", 4, scale=4).alias("avg_emi_to_income"),
        pct("_over", "loans").alias("pct_over_40"),
    )


def credit_score_gap_by_band(applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Mean gap of reported to expected credit score, by reported score band."""
    from loanbook.operators.rules import expected_score

    joined = bureau.select(
        "applicant_id", "credit_score", "missed_payments_count", "bankruptcies"
    ).join(applicants.select("applicant_id", "annual_income"), "applicant_id")
    gap = F.col("credit_score") - expected_score(
        F.col("annual_income"), F.col("missed_payments_count"), F.col("bankruptcies")
    )
    rows = joined.withColumn("score_gap", gap).filter(F.col("score_gap").isNotNull())
    g = rows.groupBy(credit_band_report("credit_score").alias("credit_band")).agg(
        F.count(F.lit(1)).alias("pulls"),
        F.sum("score_gap").alias("_gap"),
        count_where(F.abs("score_gap") > 100).alias("large_gaps"),
    )
    return g.select("credit_band", "pulls", half_up_quotient("_gap", "pulls", 1).alias("avg_gap"), "large_gaps")


def rule_probability_latest_pull(loans: DataFrame, applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Scorecard probability (in hundredths, ``pd_h``) of each distinct non-denied
    loan with an amount, using the applicant's latest bureau pull.

    Loans without an applicant or a pull are left out.
    """
    book = distinct_rows(loans, "loan_id").filter(
        (F.col("loan_status").isNull() | (F.col("loan_status") != "Denied")) & F.col("loan_amount").isNotNull()
    )
    joined = (
        book.select("loan_id", "applicant_id", "loan_type", "loan_amount", "tenure_months")
        .join(applicants.select("applicant_id", "annual_income"), "applicant_id")
        .join(
            latest_pull(bureau).select(
                "applicant_id", "credit_score", "missed_payments_count", "total_existing_debt"
            ),
            "applicant_id",
        )
    )
    pd_h = scorecard_hundredths(
        F.col("credit_score"),
        F.col("missed_payments_count"),
        F.col("total_existing_debt"),
        F.col("annual_income"),
        F.col("loan_amount"),
        F.col("tenure_months"),
    )
    return joined.withColumn("pd_h", pd_h.cast("long"))


def expected_loss_by_segment(loans: DataFrame, applicants: DataFrame, bureau: DataFrame) -> DataFrame:
    """Expected loss (scorecard probability × amount) by loan type and income band."""
    rows = rule_probability_latest_pull(loans, applicants, bureau)
    g = rows.groupBy("loan_type", income_band_strict("annual_income").alias("income_band")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("exposure"),
        F.sum(_cents("loan_amount") * F.col("pd_h")).alias("_el4"),
    )
    el_cents = half_up_int(F.col("_el4"), F.lit(100))
    return g.select(
        "loan_type",
        "income_band",
        "loans",
        F.col("exposure").cast("decimal(22,2)").alias("exposure"),
        (el_cents.cast("double") / 100).alias("expected_loss"),
        half_up_quotient(el_cents * 100, _cents("exposure"), 2).alias("expected_loss_pct"),
    )


def pricing_exceptions_by_officer(loans: DataFrame, bureau: DataFrame, officers: DataFrame) -> DataFrame:
    """Per officer: (loan, pull) pairs checked against the pricing rule, and exceptions."""
    joined = distinct_rows(loans, "loan_id").select(
        "applicant_id", "officer_id", "loan_type", "interest_rate"
    ).join(bureau.select("applicant_id", "credit_score"), "applicant_id")
    rmin, rmax = rate_range(F.col("loan_type"), F.col("credit_score"))
    rate = F.col("interest_rate").cast("double")
    checked = joined.select("officer_id", rate.alias("rate"), rmin.alias("lo"), rmax.alias("hi")).filter(
        F.col("rate").between(F.col("lo"), F.col("hi")).isNotNull()
    )
    g = checked.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("checked"),
        count_where(F.col("rate") < F.col("lo")).alias("below"),
        count_where(F.col("rate") > F.col("hi")).alias("above"),
    )
    return g.join(officers.select("officer_id"), "officer_id", "left_semi").select(
        "officer_id", "checked", "below", "above",
        pct(F.col("below") + F.col("above"), "checked").alias("exception_pct"),
    )


TOP_OFFICERS = 3


def officer_book_concentration(loans: DataFrame, officers: DataFrame, top: int = TOP_OFFICERS) -> DataFrame:
    """How concentrated each region's approved book is among its officers.

    Per region (as cleaned): officers with approved loans, approved loans and
    amount, the share of the amount held by the ``top`` largest books, and the
    Herfindahl index of officer shares (1 when one officer holds everything).
    Works on one row per officer, so the windows stay small.
    """
    book = _officer_book(loans).join(
        officers.select("officer_id", tidy_text("region").alias("region")), "officer_id"
    )
    region = Window.partitionBy("region")
    size_rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("amt"), "officer_id"))
    shares = book.withColumn("_total", F.sum("amt").over(region)).withColumn("_rank", size_rank)
    g = shares.groupBy("region").agg(
        F.count(F.lit(1)).alias("officers"),
        F.sum("n").alias("approved_loans"),
        F.first("_total").alias("_total"),
        F.sum(F.when(F.col("_rank") <= top, F.col("amt"))).alias("_top"),
        F.sum((F.col("amt").cast("double") / F.col("_total").cast("double")) ** 2).alias("_hhi"),
    )
    return g.select(
        "region",
        "officers",
        "approved_loans",
        (F.col("_total").cast("decimal(38,0)") / 100).cast("decimal(22,2)").alias("approved_amount"),
        pct("_top", "_total").alias("top_share_pct"),
        F.round("_hhi", 4).alias("hhi"),
    ).orderBy("region")
