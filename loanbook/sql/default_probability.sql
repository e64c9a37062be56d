-- Additive scorecard in hundredths per (loan, bureau pull), clipped to [1, 95].
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT l.loan_id, b.bureau_id, b.credit_score, b.missed_payments_count, b.total_existing_debt,
           a.annual_income, l.loan_amount, l.tenure_months
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
           JOIN credit_bureau b ON l.applicant_id = b.applicant_id
),
p AS (
    SELECT loan_id, bureau_id,
           5
           + CASE WHEN credit_score < 500 THEN 35 WHEN credit_score < 600 THEN 20
                  WHEN credit_score < 700 THEN 8 ELSE 0 END
           + coalesce(missed_payments_count * 6, 0)
           + CASE WHEN annual_income IS NULL OR total_existing_debt IS NULL THEN 0
                  WHEN total_existing_debt > greatest(annual_income, 1) * 0.5 THEN 12
                  WHEN total_existing_debt > greatest(annual_income, 1) * 0.3 THEN 5 ELSE 0 END
           + CASE WHEN loan_amount > annual_income * 0.8 THEN 8 ELSE 0 END
           + CASE WHEN tenure_months >= 120 THEN 5 WHEN tenure_months >= 60 THEN 2 ELSE 0 END AS h
    FROM j
)
SELECT loan_id, bureau_id, least(greatest(h, 1), 95) / 100.0 AS default_probability
FROM p
