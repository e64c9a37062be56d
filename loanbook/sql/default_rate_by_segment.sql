-- Default rate and mean loan amount by loan type and income band (strict bounds).
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT l.loan_type,
           CASE WHEN a.annual_income < 300000 THEN '< 3L'
                WHEN a.annual_income < 600000 THEN '3L-6L'
                WHEN a.annual_income < 1000000 THEN '6L-10L'
                WHEN a.annual_income < 2000000 THEN '10L-20L'
                ELSE '> 20L' END AS income_band,
           l.default_flag, l.loan_amount
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
),
g AS (
    SELECT loan_type, income_band, count(*) AS total_loans,
           count(*) FILTER (WHERE default_flag) AS total_defaults,
           CAST(sum(loan_amount) * 100 AS HUGEINT) AS cents, count(loan_amount) AS n_amt
    FROM j GROUP BY loan_type, income_band
)
SELECT loan_type, income_band, total_loans, total_defaults,
       ((20000 * total_defaults + total_loans) // (2 * total_loans)) / 100.0 AS default_rate_pct,
       CASE WHEN n_amt = 0 THEN NULL
            WHEN cents < 0 THEN -((2 * (-cents) + n_amt) // (2 * n_amt)) / 100.0
            ELSE ((2 * cents + n_amt) // (2 * n_amt)) / 100.0 END AS avg_loan_amount
FROM g
ORDER BY default_rate_pct DESC
