"""The portfolio ETL: clean, enrich, validate and load the five base tables.

``transform_portfolio`` composes the cleaners and features lazily; the
validation gate is its only action. ``load_portfolio`` checks every table
constraint on the cleaned rows before the first write and then writes the
tables parents first. ``load_with_quarantine`` is the at-scale variant: it
sets offending rows aside instead of failing.

Both load a delivery into a target that may hold earlier ones. Its five tables
appear together (see ``loanbook.sources.manifest``). A delivery has a name;
sending it again under that name changes nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import cleaning, features, quality
from loanbook.operators import reports as rep
from loanbook.schema import KEYS, LOAD_ORDER, SCHEMAS
from loanbook.session import checkpoint_dir, run_dir
from loanbook.sources import Target, read_portfolio, write_new, write_once
from loanbook.sources.manifest import Delivery, Part

LOADED_TABLES = list(LOAD_ORDER)
LOAD_COLUMNS = "tbl string, rows_written long, bad_rows long"


class PortfolioValidationError(ValueError):
    """Raised when a validation gate finds violations; carries the report rows.

    After a load, ``bad_rows`` has the number of rows of each table that break a rule.
    """

    def __init__(self, message: str, violations: list[dict], bad_rows: dict[str, int] | None = None):
        super().__init__(message)
        self.violations = violations
        self.bad_rows = bad_rows or {}


class KeysInTargetError(ValueError):
    """A delivery has keys that the target holds already; ``tables`` names where."""

    def __init__(self, tables: list[str]):
        super().__init__(f"nothing loaded: keys already in the target in {', '.join(tables)}")
        self.tables = tables


@dataclass
class TransformResult:
    tables: dict[str, DataFrame]
    enriched_applicants: DataFrame
    enriched_loans: DataFrame


def _raise_on(report: DataFrame, what: str) -> None:
    """Collect the (small) violation report; raise when any count is positive."""
    bad = [r.asDict() for r in report.filter(F.col("violations") > 0).collect()]
    if bad:
        raise PortfolioValidationError(f"{what}: {len(bad)} rules violated", bad)


def transform_portfolio(tables: dict[str, DataFrame]) -> TransformResult:
    """Clean the five tables, enrich applicants and loans, and gate on validation.

    Raises ``PortfolioValidationError`` when any of the five validation
    rules has a violation on the cleaned tables.
    """
    result = _clean_and_enrich(tables)
    _raise_on(quality.validate_portfolio(result.tables), "validation failed")
    return result


def _clean_and_enrich(tables: dict[str, DataFrame]) -> TransformResult:
    clean = cleaning.clean_portfolio({n: tables[n] for n in LOADED_TABLES})
    enriched_applicants = features.enrich_applicants(clean["applicants"], clean["credit_bureau"])
    return TransformResult(clean, enriched_applicants, features.enrich_loans(clean["loans"], enriched_applicants))


def constraint_report(tables: dict[str, DataFrame], target: Target | None = None) -> tuple[list[dict], dict[str, int]]:
    """Every broken rule as (tbl, rule, violations), and the bad rows of each table.

    All rules of a table are evaluated in one pass. Exact repeats count each
    for itself; a row that breaks several rules is one bad row. A reference may
    resolve to a row that ``target`` holds.
    """
    violations, bad = [], {}
    parents = {n: _with_target(tables[n], n, target) for n in LOADED_TABLES}
    for name in LOADED_TABLES:
        rules = quality.row_rules(name) | {rule: cond for (t, rule), cond in quality.validation_rules().items() if t == name}
        flagged = quality.flag_rows({n: tables[n] for n in LOADED_TABLES}, name, parents, repeats=True, rules=rules)
        # One row for each combination of broken rules that occurs.
        found = flagged.filter(F.size("_rules") > 0).groupBy("_rules").count().collect()
        bad[name] = sum(r["count"] for r in found)
        for rule in sorted({x for r in found for x in r["_rules"]}):
            violations.append({"tbl": name, "rule": rule, "violations": sum(r["count"] for r in found if rule in r["_rules"])})
    return violations, bad


def _with_target(df: DataFrame, table: str, target: Target | None) -> DataFrame:
    """Keys of ``df`` and of the rows that the target holds."""
    keys = df.select(KEYS[table])
    return keys.unionByName(target.read(table).select(KEYS[table])) if target and target.rows(table) else keys


def content_name(tables: dict[str, DataFrame]) -> str:
    """A name for a delivery that the same rows always give, in whatever order and files."""
    sums = []
    for name in LOADED_TABLES:
        row = F.xxhash64(*SCHEMAS[name].names).cast("decimal(38,0)")
        sums.append(tuple(tables[name].agg(F.count(F.lit(1)), F.sum(row)).first()))
    return hashlib.sha256(repr(sums).encode()).hexdigest()[:20]


def append_delivery(tables: dict[str, DataFrame], target: Target, name: str) -> Delivery:
    """Write the five tables, parents first, and publish them together as one delivery.

    Raises ``KeysInTargetError`` before any write if a table has a key that the
    target holds already.
    """
    spark = target.spark
    known = [t for t in LOADED_TABLES if target.rows(t)
             and not tables[t].select(KEYS[t]).join(target.read(t).select(KEYS[t]), KEYS[t], "left_semi").isEmpty()]
    if known:
        raise KeysInTargetError(known)
    folder, parts = target.new_folder(), {}
    for t in LOADED_TABLES:
        tables[t].write.parquet(f"{target.path}/{folder}/{t}")
        parts[t] = Part(f"{folder}/{t}", spark.read.parquet(f"{target.path}/{folder}/{t}").count())
    delivery = Delivery(name, parts)
    target.publish(delivery)
    return delivery


def deliver(tables: dict[str, DataFrame], target: str, name: str) -> DataFrame:
    """Add rows that satisfy all rules to ``target`` as one delivery and report on it.

    One row per table: (tbl, outcome, rows_delivered, rows_written,
    rows_in_target). ``outcome`` is 'loaded'; 'repeated' if the target has a
    delivery of that name; or 'refused' if any table has a key that is in the
    target. Nothing is written then.
    """
    spark = next(iter(tables.values())).sparkSession
    now, outcome = Target(spark, target), "repeated"
    if not now.delivery(name):
        try:
            append_delivery(tables, now, name)
            now, outcome = Target(spark, target), "loaded"
        except KeysInTargetError:
            outcome = "refused"
    rows = []
    for t in LOADED_TABLES:
        written = now.delivery(name).parts[t].rows if outcome == "loaded" else 0
        rows.append((t, outcome, written if outcome == "loaded" else tables[t].count(), written, now.rows(t)))
    return spark.createDataFrame(rows, "tbl string, outcome string, rows_delivered long, rows_written long, rows_in_target long")


def load_portfolio(tables: dict[str, DataFrame], target: str, delivery: str | None = None) -> tuple[DataFrame, TransformResult]:
    """Clean, enrich, validate and add the five tables to ``target``.

    All rules are checked on the cleaned rows before the first write. If any is
    broken, nothing is written and ``PortfolioValidationError`` reports them
    all; ``KeysInTargetError`` does if rows of other deliveries have the same
    keys. ``delivery`` names what is loaded, by default after its content: a
    delivery that is in the target already is not written again. Returns (tbl,
    rows_written, bad_rows) and the transform result (enriched frames are not
    written).
    """
    spark = next(iter(tables.values())).sparkSession
    result = _clean_and_enrich(tables)
    now, name = Target(spark, target), delivery or content_name(tables)
    done = now.delivery(name)
    if not done:
        violations, bad = constraint_report(result.tables, now)
        if violations:
            raise PortfolioValidationError(f"{len(violations)} rules broken, nothing loaded", violations, bad)
        done = append_delivery(result.tables, now, name)
    return spark.createDataFrame([(t, done.parts[t].rows, 0) for t in LOADED_TABLES], LOAD_COLUMNS), result


def load_with_quarantine(tables: dict[str, DataFrame], target: str, delivery: str | None = None) -> DataFrame:
    """Add the clean rows to ``target`` and set the rest aside, parents first.

    Rows are cleaned and exact repeats dropped. A row is set aside when it
    breaks a row rule, shares its key with a different row or with one in the
    target, or refers to a parent row that was not loaded. ``Target.read_aside``
    returns such rows with the first rule they break. Each table is written
    once, split by whether its rows were loaded. A delivery that is in the
    target already is not written again. Returns (tbl, rows_written,
    rows_quarantined).
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)
    now, name = Target(spark, target), delivery or content_name(tables)
    done = now.delivery(name)
    if not done:
        clean = cleaning.clean_portfolio({n: tables[n] for n in LOADED_TABLES})
        folder, parts, loaded = now.new_folder(), {}, {}
        for t in LOADED_TABLES:
            flagged = quality.flag_rows(clean, t, parents_ok=loaded)
            if now.rows(t):
                known = now.read(t).select(F.col(KEYS[t]).alias("_known"))
                flagged = flagged.join(known, F.col(KEYS[t]) == F.col("_known"), "left").withColumn(
                    "_rules", F.when(F.col("_known").isNotNull(), F.array_append("_rules", F.lit("key_in_target"))).otherwise(F.col("_rules")))
            path = f"{folder}/{t}"
            flagged.select(*SCHEMAS[t].names, F.get("_rules", F.lit(0)).alias("rule"), (F.size("_rules") == 0).alias("loaded")) \
                .write.partitionBy("loaded").parquet(f"{now.path}/{path}")
            written = {r["loaded"]: r["count"] for r in spark.read.schema("loaded boolean").parquet(f"{now.path}/{path}").groupBy("loaded").count().collect()}
            parts[t] = Part(f"{path}/loaded=true", written.get(True, 0), f"{path}/loaded=false", written.get(False, 0))
            own = spark.read.schema(SCHEMAS[t]).parquet(f"{now.path}/{parts[t].path}") if parts[t].rows else clean[t].limit(0)
            loaded[t] = _with_target(own, t, now)
        done = Delivery(name, parts)
        now.publish(done)
    rows = [(t, done.parts[t].rows, done.parts[t].aside) for t in LOADED_TABLES]
    return spark.createDataFrame(rows, "tbl string, rows_written long, rows_quarantined long")


def write_quarantine_listing(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the offending raw rows with their columns, table and rule; return what was written."""
    write_new({"": quality.rows_breaking_rules(tables)}, path, partition_by=["tbl"])
    return next(iter(tables.values())).sparkSession.read.parquet(path)


SUITE = {
    "default_rate_by_segment": lambda t: rep.default_rate_by_segment(t["loans"], t["applicants"]),
    "credit_band_analysis": lambda t: rep.credit_band_analysis(t["loans"], t["credit_bureau"]),
    "officer_performance": lambda t: rep.officer_performance(t["loans"], t["loan_officer"]),
    "repayment_behavior": lambda t: rep.repayment_behavior(t["loans"], t["repayments"]),
    "rolling_default_trend": lambda t: rep.rolling_default_trend(t["loans"]),
    "high_risk_applicants": lambda t: rep.high_risk_applicants(t["applicants"], t["credit_bureau"]),
}


def run_report_suite(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the six portfolio reports to ``target/<report>``, a new folder; (report, rows)."""
    spark = next(iter(tables.values())).sparkSession
    rows = list(write_new({name: build(tables) for name, build in SUITE.items()}, target).items())
    return spark.createDataFrame(rows, "report string, rows_written long")


def post_load_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts, the overall default rate and a ten-row preview as (check, tbl, value, detail)."""
    counts = rep.table_row_counts(tables, LOADED_TABLES).select(
        F.lit("row_count").alias("check"), "tbl", F.col("row_count").cast("double").alias("value"),
        F.lit(None).cast("string").alias("detail"),
    )
    rate = rep.portfolio_default_rate(tables["loans"]).selectExpr(
        "stack(3, 'total_loans', cast(total_loans as double), 'defaults', cast(defaults as double),"
        " 'default_rate_pct', default_rate_pct) as (check, value)"
    ).select("check", F.lit("loans").alias("tbl"), "value", F.lit(None).cast("string").alias("detail"))
    preview = rep.loan_preview(tables["loans"], tables["applicants"]).select(
        F.lit("preview").alias("check"), F.lit("loans").alias("tbl"),
        F.col("loan_amount").cast("double").alias("value"),
        F.concat_ws(" | ", "full_name", "loan_type", "loan_status").alias("detail"),
    )
    return counts.unionByName(rate).unionByName(preview)


# (spark, root) jobs --------------------------------------------------------

def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_portfolio(spark, root)


def cleaned_officers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_officers(_tables(spark, root)["loan_officer"])


def cleaned_applicants(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_applicants(_tables(spark, root)["applicants"])


def cleaned_bureau(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bureau(_tables(spark, root)["credit_bureau"])


def cleaned_loans(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_loans(_tables(spark, root)["loans"])


def cleaned_repayments(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_repayments(_tables(spark, root)["repayments"])


def enriched_applicants(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return features.enrich_applicants(
        cleaning.clean_applicants(t["applicants"]), cleaning.clean_bureau(t["credit_bureau"])
    )


def portfolio_transform(spark: SparkSession, root: str) -> DataFrame:
    """Enriched loans of the cleaned portfolio; fails when the gate does."""
    return transform_portfolio(_tables(spark, root)).enriched_loans


def portfolio_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load into ``target`` (by default a fresh folder); (tbl, rows_written, bad_rows).

    If a rule is broken, no table is written, so every ``rows_written`` is 0.
    ``load_portfolio`` raises instead and names the rules.
    """
    try:
        return load_portfolio(_tables(spark, root), target or run_dir(spark, "portfolio_load"))[0]
    except PortfolioValidationError as err:
        return spark.createDataFrame([(name, 0, err.bad_rows[name]) for name in LOADED_TABLES], LOAD_COLUMNS)


def portfolio_load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return load_with_quarantine(_tables(spark, root), run_dir(spark, "portfolio_load_quarantine"))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "quarantine_invalid_rows")
    return write_quarantine_listing(_tables(spark, root), f"{base}/quarantine").select("tbl", "key_value", "rule").distinct()


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "report_suite")
    return run_report_suite(_tables(spark, root), base)


def post_load_check_job(spark: SparkSession, root: str) -> DataFrame:
    return post_load_check(_tables(spark, root))


def distinct_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Write one copy of each exactly repeated repayment row; return the written table."""
    from loanbook.operators.rows import distinct_rows

    path = run_dir(spark, "distinct_repayments")
    write_once(distinct_rows(_tables(spark, root)["repayments"], "repayment_id"), path)
    return spark.read.schema(SCHEMAS["repayments"]).parquet(path)


__all__ = [
    "KeysInTargetError",
    "PortfolioValidationError",
    "append_delivery",
    "load_portfolio",
    "load_with_quarantine",
    "transform_portfolio",
]
