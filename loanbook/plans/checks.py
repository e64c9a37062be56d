"""Data-quality jobs over the raw tables, as stored (repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import quality
from loanbook.sources import read_portfolio


def raw_validation_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_portfolio(read_portfolio(spark, root, ["applicants", "credit_bureau", "loans"]))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(read_portfolio(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(read_portfolio(spark, root, ["applicants", "loans", "ml_scores"]))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ranges(read_portfolio(spark, root, ["applicants", "credit_bureau"]))


def type_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_type_bounds(read_portfolio(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(read_portfolio(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(read_portfolio(spark, root))
