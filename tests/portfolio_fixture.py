"""A five-loan portfolio that sits on band and flag boundaries, built in memory.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from loanbook.schema import SCHEMAS

D = Decimal


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    defaults = {
        "loan_officer": {"branch": "Main", "joined_date": dt.date(2015, 1, 1)},
        "applicants": {"age": 30, "gender": "Female", "city": "Pune", "states": "Maharashtra",
                       "employment_type": "Salaried", "education_level": "Graduate",
                       "years_employed": 5, "marital_status": "Single", "full_name": "A Person"},
        "credit_bureau": {"existing_loans_count": 1, "bureau_pull_date": dt.date(2020, 6, 1)},
        "loans": {"approval_date": None},
        "repayments": {"paid_date": None, "amount_paid": D("0.00"), "amount_due": D("1000.00")},
        "ml_scores": {},
    }[table]
    names = SCHEMAS[table].names
    return [tuple({**defaults, **r}.get(n) for n in names) for r in rows]


def frame(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(_rows(table, rows), SCHEMAS[table])


def golden(spark) -> dict:
    officers = frame(spark, "loan_officer", [
        {"officer_id": 1, "full_name": "Asha Rao", "region": "North"},
        {"officer_id": 2, "full_name": "Dev Iyer", "region": "North"},
        {"officer_id": 3, "full_name": "Mira Sen", "region": "East"},
    ])
    applicants = frame(spark, "applicants", [
        {"applicant_id": 1, "annual_income": D("300000.00")},
        {"applicant_id": 2, "annual_income": D("600000.00")},
        {"applicant_id": 3, "annual_income": D("250000.00")},
    ])
    bureau = frame(spark, "credit_bureau", [
        {"bureau_id": 1, "applicant_id": 1, "credit_score": 499, "total_existing_debt": D("120000.00"),
         "missed_payments_count": 3, "bankruptcies": 1},
        {"bureau_id": 2, "applicant_id": 2, "credit_score": 750, "total_existing_debt": D("60000.00"),
         "missed_payments_count": 0, "bankruptcies": 0},
        {"bureau_id": 3, "applicant_id": 3, "credit_score": 550, "total_existing_debt": D("125000.00"),
         "missed_payments_count": 3, "bankruptcies": 0},
    ])
    spec = [
        (1, 1, 1, "Personal", "240000", "12.00", 12, dt.date(2021, 1, 10), "Defaulted", True),
        (2, 2, 1, "Home", "3000000", "8.50", 120, dt.date(2021, 1, 20), "Approved", False),
        (3, 3, 2, "Personal", "200000", "15.00", 24, dt.date(2021, 2, 5), "Defaulted", True),
        (4, 2, 2, "Auto", "900000", "9.50", 60, dt.date(2021, 5, 1), "Closed", False),
        (5, 1, 3, "Personal", "100000", "16.00", 12, dt.date(2021, 6, 15), "Denied", False),
    ]
    loans = frame(spark, "loans", [
        {"loan_id": i, "applicant_id": a, "officer_id": o, "loan_type": t, "loan_amount": D(amt),
         "interest_rate": D(rate), "tenure_months": n, "application_date": d,
         "approval_date": None if s == "Denied" else d + dt.timedelta(days=5),
         "loan_status": s, "default_flag": f}
        for i, a, o, t, amt, rate, n, d, s, f in spec
    ])
    statuses = [(1, "Paid"), (1, "Late"), (1, "Missed"), (2, "Paid"), (2, "Paid"), (3, "Paid"), (3, "Missed")]
    repayments = frame(spark, "repayments", [
        {"repayment_id": i + 1, "loan_id": loan, "due_date": dt.date(2021, 3, 1) + dt.timedelta(days=30 * i),
         "payment_status": st,
         "paid_date": None if st == "Missed" else dt.date(2021, 3, 1) + dt.timedelta(days=30 * i),
         "amount_paid": D("0.00") if st == "Missed" else D("1000.00")}
        for i, (loan, st) in enumerate(statuses)
    ])
    return {"loan_officer": officers, "applicants": applicants, "credit_bureau": bureau,
            "loans": loans, "repayments": repayments}


def write_tables(tables: dict, root: str) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
