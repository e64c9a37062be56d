"""Data-quality checks: the portfolio's validation rules and table constraints.

Parquet tables cannot enforce keys or CHECK clauses, so each constraint of
the schema becomes a counting job. Every table's rules are evaluated in one
aggregate, so a table is scanned once per check no matter how many columns
it has, and the result is a handful of rows.

Reference checks pre-aggregate the child table by key before the anti join
with the parent's keys, so a key carried by a large share of the child rows
is combined map-side instead of landing in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import count_where
from loanbook.schema import (
    DECIMAL_LIMITS,
    DOMAINS,
    FOREIGN_KEYS,
    KEYS,
    RANGES,
    SCHEMAS,
    TEXT_LIMITS,
    required_columns,
)
from loanbook.session import checkpoint_dir

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_rows(df: DataFrame, table: str, checks: dict[str, Column], label: str = "column_name") -> DataFrame:
    """One aggregate over ``df``; one output row (tbl, label, violations) per check."""
    names = list(checks)
    agg = df.agg(*[count_where(c).alias(f"_{i}") for i, c in enumerate(checks.values())])
    stack = ", ".join(f"'{n}', _{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"'{table}' AS tbl", f"stack({len(names)}, {stack}) AS ({label}, violations)")


# The portfolio's five validation rules: (table, rule) -> violating condition.
def validation_rules() -> dict[tuple[str, str], Column]:
    return {
        ("applicants", "negative_income"): F.col("annual_income") < 0,
        ("credit_bureau", "score_out_of_range"): (F.col("credit_score") < 300) | (F.col("credit_score") > 900),
        ("loans", "negative_loan_amount"): F.col("loan_amount") < 0,
        ("loans", "null_default_flag"): F.col("default_flag").isNull(),
        ("loans", "denied_with_approval"): (F.col("loan_status") == "Denied") & F.col("approval_date").isNotNull(),
    }


def validate_portfolio(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the five validation rules: (tbl, rule, violations)."""
    by_table: dict[str, dict[str, Column]] = {}
    for (tbl, rule), cond in validation_rules().items():
        by_table.setdefault(tbl, {})[rule] = cond
    return _union([_count_rows(tables[t], t, rules, "rule") for t, rules in by_table.items()])


def not_null_conditions(table: str) -> dict[str, Column]:
    return {c: F.col(c).isNull() for c in required_columns(table)}


def domain_conditions(table: str) -> dict[str, Column]:
    return {
        c: F.col(c).isNotNull() & ~F.col(c).isin(*values)
        for (t, c), values in DOMAINS.items()
        if t == table
    }


def range_conditions(table: str) -> dict[str, Column]:
    out = {}
    for (t, c), (lo, hi) in RANGES.items():
        if t != table:
            continue
        cond = None
        if lo is not None:
            cond = F.col(c) < lo
        if hi is not None:
            cond = F.col(c) > hi if cond is None else cond | (F.col(c) > hi)
        out[c] = cond
    return out


def bound_conditions(table: str) -> dict[str, Column]:
    """Text longer than its limit (in characters), or a decimal too wide."""
    out = {}
    for (t, c), n in TEXT_LIMITS.items():
        if t == table:
            out[c] = F.char_length(c) > n
    for (t, c), (p, s) in DECIMAL_LIMITS.items():
        if t == table:
            out[c] = F.abs(F.col(c)) >= F.lit(10 ** (p - s))
    return out


def _per_table(tables: dict[str, DataFrame], conditions) -> DataFrame:
    frames = []
    for name in SCHEMAS:
        if name not in tables:
            continue
        checks = conditions(name)
        if checks:
            frames.append(_count_rows(tables[name], name, checks))
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in every required column: (tbl, column_name, violations)."""
    return _per_table(tables, not_null_conditions)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared categorical domains; NULL passes."""
    return _per_table(tables, domain_conditions)


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared numeric ranges; NULL passes."""
    return _per_table(tables, range_conditions)


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values too long or too wide for the target column types."""
    return _per_table(tables, bound_conditions)


def duplicate_keys_of(df: DataFrame, table: str) -> DataFrame:
    """Keys stored in two or more rows, with whether those rows are identical.

    The first pass reads only the keys. Rows of repeated keys are identical
    exactly when the smallest and largest whole row are equal (NULL-safe), so
    no group is collected.
    """
    key = KEYS[table]
    repeated = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    whole = F.struct(*df.columns)
    agg = df.join(repeated, df[key].eqNullSafe(F.col("_k"))).groupBy(key, "copies").agg(
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
    )
    return agg.select(
        F.lit(table).alias("tbl"),
        F.col(key).cast("long").alias("key_value"),
        "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values stored more than once, in any of the tables."""
    return _union([duplicate_keys_of(tables[n], n) for n in SCHEMAS if n in tables])


def orphans_of(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child key values (with their row counts) that match no parent key."""
    counts = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = parent.select(F.col(parent_key).alias("_k"))
    return counts.join(keys, "_k", "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Unresolved references: (tbl, column_name, parent, violations, distinct_keys)."""
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        missing = orphans_of(tables[child], column, tables[parent], parent_key)
        frames.append(
            missing.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations"),
                F.count(F.lit(1)).alias("distinct_keys"),
            ).select(
                F.lit(child).alias("tbl"),
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent"),
                "violations",
                "distinct_keys",
            )
        )
    return _union(frames)


def row_rules(table: str) -> dict[str, Column]:
    """Per-row constraint rules of ``table``, named '<kind>:<column>'."""
    rules: dict[str, Column] = {}
    for kind, conditions in (
        ("not_null", not_null_conditions),
        ("domain", domain_conditions),
        ("range", range_conditions),
        ("bounds", bound_conditions),
    ):
        for c, cond in conditions(table).items():
            rules[f"{kind}:{c}"] = cond
    if table == "loans":
        rules["denied_with_approval"] = validation_rules()[("loans", "denied_with_approval")]
    return rules


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Every per-row rule of every table in one aggregate per table.

    Returns (tbl, check, column_name, violations), where ``check`` is the
    rule kind (not_null, domain, range, bounds, or a named validation rule).
    """
    frames = []
    for name in SCHEMAS:
        if name not in tables:
            continue
        counted = _count_rows(tables[name], name, row_rules(name), "rule")
        kind = F.split(F.col("rule"), ":")
        frames.append(counted.select(
            "tbl",
            kind[0].alias("check"),
            F.coalesce(F.get(kind, 1), F.col("rule")).alias("column_name"),
            "violations",
        ))
    return _union(frames)


def broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the rules a row breaks, in their order (may be empty)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def flag_rows(
    tables: dict[str, DataFrame],
    table: str,
    parents_ok: dict[str, DataFrame] | None = None,
    repeats: bool = False,
    rules: dict[str, Column] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``_rules``: every rule each row breaks.

    Rules: the row rules (or ``rules``), 'duplicate_key' when two or more rows
    carry the key, and 'orphan:<column>' when a reference resolves to no row of
    ``parents_ok[parent]`` (by default the whole parent table). Exact repeats
    count once, or each for itself with ``repeats``.
    """
    key = KEYS[table]
    checkpoint_dir(tables[table].sparkSession)
    # De-duplication and the count per key share one partitioning.
    rows = tables[table].repartition(key)
    rows = rows if repeats else rows.distinct()
    shared = F.col(key).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(key)) > 1)
    found = broken_rules(row_rules(table) if rules is None else rules)
    flagged = rows.withColumn("_shared", shared).withColumn(
        "_rules", F.when(F.col("_shared"), F.array_append(found, F.lit("duplicate_key"))).otherwise(found)
    ).drop("_shared")
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child != table or parent not in tables:
            continue
        # References are counted per key before they meet the parents. The few
        # that resolve to nothing are kept as a table of their own: Spark then
        # broadcasts it by its true size, or splits a hot key in the join.
        parents = (parents_ok or {}).get(parent, tables[parent])
        missing = orphans_of(tables[table], column, parents, parent_key).select("_k").checkpoint()
        flagged = flagged.join(missing, flagged[column] == F.col("_k"), "left").withColumn(
            "_rules",
            F.when(F.col("_k").isNotNull(), F.array_append("_rules", F.lit(f"orphan:{column}"))).otherwise(F.col("_rules")),
        ).drop("_k")
    return flagged


def rows_breaking_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """(tbl, key_value, rule, row) for every rule that a stored row breaks; ``row`` holds its columns as JSON."""
    frames = []
    for name in SCHEMAS:
        if name in tables:
            frames.append(flag_rows(tables, name).filter(F.size("_rules") > 0).select(
                F.lit(name).alias("tbl"),
                F.col(KEYS[name]).cast("long").alias("key_value"),
                F.explode("_rules").alias("rule"),
                F.to_json(F.struct(*SCHEMAS[name].names)).alias("row"),
            ))
    return _union(frames)


def quarantine_invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (tbl, key_value, rule) broken by a stored row, checked as stored."""
    return rows_breaking_rules(tables).select("tbl", "key_value", "rule").distinct()
