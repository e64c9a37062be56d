"""Table definitions of the portfolio: column types, keys and constraints.

The six tables are loan_officer, applicants, credit_bureau, loans, repayments
and ml_scores. Their declared constraints (required columns, categorical
domains, numeric ranges, text and decimal limits, keys and references) are
kept here as data so the validation jobs can check any table against them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "loan_officer": _struct(
        ("officer_id", LONG),
        ("full_name", STR),
        ("branch", STR),
        ("region", STR),
        ("joined_date", DATE),
    ),
    "applicants": _struct(
        ("applicant_id", LONG),
        ("full_name", STR),
        ("age", INT),
        ("gender", STR),
        ("city", STR),
        ("states", STR),
        ("employment_type", STR),
        ("annual_income", T.DecimalType(12, 2)),
        ("education_level", STR),
        ("years_employed", INT),
        ("marital_status", STR),
    ),
    "credit_bureau": _struct(
        ("bureau_id", LONG),
        ("applicant_id", LONG),
        ("credit_score", INT),
        ("existing_loans_count", INT),
        ("total_existing_debt", T.DecimalType(12, 2)),
        ("missed_payments_count", INT),
        ("bankruptcies", INT),
        ("bureau_pull_date", DATE),
    ),
    "loans": _struct(
        ("loan_id", LONG),
        ("applicant_id", LONG),
        ("officer_id", LONG),
        ("loan_type", STR),
        ("loan_amount", T.DecimalType(12, 2)),
        ("interest_rate", T.DecimalType(5, 2)),
        ("tenure_months", INT),
        ("application_date", DATE),
        ("approval_date", DATE),
        ("loan_status", STR),
        ("default_flag", BOOL),
    ),
    "repayments": _struct(
        ("repayment_id", LONG),
        ("loan_id", LONG),
        ("due_date", DATE),
        ("paid_date", DATE),
        ("amount_due", T.DecimalType(12, 2)),
        ("amount_paid", T.DecimalType(12, 2)),
        ("payment_status", STR),
    ),
    "ml_scores": _struct(
        ("score_id", LONG),
        ("loan_id", LONG),
        ("applicant_id", LONG),
        ("default_probability", T.DecimalType(5, 4)),
        ("risk_tier", STR),
        ("model_version", STR),
        ("scored_at", T.TimestampNTZType()),
    ),
}

# Feeds that are read as they come and belong to no loaded table.
FEEDS: dict[str, T.StructType] = {
    "payment_feed": _struct(
        ("repayment_id", LONG),
        ("paid_date", DATE),
        ("amount_paid", T.DecimalType(12, 2)),
        ("received_at", T.TimestampNTZType()),
    ),
    "registrations": _struct(
        ("registration_id", LONG),
        ("full_name", STR),
        ("birth_date", DATE),
        ("phone", STR),
        ("registered_on", DATE),
    ),
}

# Tables written by the load, parents before children.
LOAD_ORDER = ["loan_officer", "applicants", "credit_bureau", "loans", "repayments"]

# Primary key of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns the schema allows to be NULL; every other column is required.
NULLABLE = {
    "loans": ("approval_date", "loan_status"),
    "repayments": ("paid_date",),
    "ml_scores": ("scored_at",),
}

# Declared categorical domains: (table, column) -> allowed values.
DOMAINS = {
    ("applicants", "gender"): ("Male", "Female", "Other"),
    ("applicants", "education_level"): ("Graduate", "Post-Graduate", "Other"),
    ("applicants", "employment_type"): ("Self", "Salaried", "Business Owner"),
    ("applicants", "marital_status"): ("Married", "Divorced", "Single", "Widowed"),
    ("loans", "loan_status"): ("Approved", "Defaulted", "Denied", "Closed"),
    ("ml_scores", "risk_tier"): ("Low", "Medium", "High", "Very High"),
}

# Declared numeric ranges: (table, column) -> (lowest, highest); None is open.
RANGES = {
    ("applicants", "age"): (18, 75),
    ("applicants", "years_employed"): (0, None),
    ("credit_bureau", "credit_score"): (300, 900),
}

# Target text columns and their length limits in characters.
TEXT_LIMITS = {
    ("loan_officer", "full_name"): 100,
    ("loan_officer", "branch"): 100,
    ("loan_officer", "region"): 50,
    ("applicants", "full_name"): 100,
    ("applicants", "city"): 100,
    ("applicants", "states"): 100,
    ("applicants", "employment_type"): 50,
    ("applicants", "marital_status"): 50,
    ("loans", "loan_type"): 100,
    ("repayments", "payment_status"): 20,
    ("ml_scores", "risk_tier"): 20,
    ("ml_scores", "model_version"): 20,
}

# Target decimal columns as (precision, scale); a value must fit the type.
DECIMAL_LIMITS = {
    ("applicants", "annual_income"): (12, 2),
    ("credit_bureau", "total_existing_debt"): (12, 2),
    ("loans", "loan_amount"): (12, 2),
    ("loans", "interest_rate"): (5, 2),
    ("repayments", "amount_due"): (10, 2),
    ("repayments", "amount_paid"): (10, 2),
    ("ml_scores", "default_probability"): (5, 4),
}

# Declared references: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("credit_bureau", "applicant_id", "applicants", "applicant_id"),
    ("loans", "applicant_id", "applicants", "applicant_id"),
    ("loans", "officer_id", "loan_officer", "officer_id"),
    ("repayments", "loan_id", "loans", "loan_id"),
    ("ml_scores", "loan_id", "loans", "loan_id"),
    ("ml_scores", "applicant_id", "applicants", "applicant_id"),
)


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that must never be NULL."""
    nullable = NULLABLE.get(table, ())
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]
