"""Typed scans of the portfolio tables and schema conformance.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
files). Reads always pass the declared schema, so no scan infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schema import FEEDS, KEYS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one portfolio table or feed under ``root`` with its declared schema."""
    return spark.read.schema((SCHEMAS | FEEDS)[name]).parquet(table_path(root, name))


def read_portfolio(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Scan several tables; returns name -> DataFrame."""
    names = list(names) if names is not None else list(SCHEMAS)
    return {n: read_table(spark, root, n) for n in names}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Scan a portfolio table over JDBC in ``partitions`` parallel key ranges.

    The table's primary key splits [lower, upper] into ranges, one query and
    one connection per range; the result is conformed to the declared schema.
    """
    df = spark.read.jdbc(
        url,
        source_table or name,
        column=KEYS[name],
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
    lowered = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    return conform_schema(lowered, name)


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Keep the table's columns in declared order, drop extras, coerce types.

    Floating-point NaN becomes NULL before the cast, so a NaN never turns
    into a number or a clipped bound. Columns the frame lacks are NULL.
    """
    schema = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(present[f.name], (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# Column defaults of the target tables, used for columns a feed omits.
def _defaults(scored_at: dt.datetime | None) -> dict[str, dict[str, object]]:
    return {
        "credit_bureau": {
            "existing_loans_count": 0,
            "total_existing_debt": 0,
            "missed_payments_count": 0,
            "bankruptcies": 0,
        },
        "loans": {"default_flag": False},
        "repayments": {"amount_paid": 0},
        "ml_scores": {"scored_at": scored_at},
    }


def apply_defaults(df: DataFrame, table: str, scored_at: dt.datetime | None = None) -> DataFrame:
    """Fill columns the frame omits with the table's declared defaults.

    An explicit NULL stays NULL; only absent columns are filled. The score
    time defaults to the session's current local time unless given.
    """
    present = set(df.columns)
    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    fills = {}
    for name, value in _defaults(scored_at).get(table, {}).items():
        if name in present:
            continue
        if name == "scored_at" and value is None:
            fills[name] = F.localtimestamp()
        else:
            fills[name] = F.lit(value).cast(types[name])
    return df.withColumns(fills) if fills else df
