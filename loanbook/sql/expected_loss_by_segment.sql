-- Expected loss (scorecard probability × amount, latest bureau pull) by loan type and income band.
WITH l AS (
    SELECT DISTINCT * FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND loan_amount IS NOT NULL
),
b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY bureau_pull_date DESC, bureau_id DESC) AS rn
        FROM credit_bureau WHERE applicant_id IS NOT NULL
    ) WHERE rn = 1
),
j AS (
    SELECT l.loan_type,
           CASE WHEN a.annual_income < 300000 THEN '< 3L' WHEN a.annual_income < 600000 THEN '3L-6L'
                WHEN a.annual_income < 1000000 THEN '6L-10L' WHEN a.annual_income < 2000000 THEN '10L-20L'
                ELSE '> 20L' END AS income_band,
           l.loan_amount,
           least(greatest(5
           + CASE WHEN b.credit_score < 500 THEN 35 WHEN b.credit_score < 600 THEN 20
                  WHEN b.credit_score < 700 THEN 8 ELSE 0 END
           + coalesce(b.missed_payments_count * 6, 0)
           + CASE WHEN a.annual_income IS NULL OR b.total_existing_debt IS NULL THEN 0
                  WHEN b.total_existing_debt > greatest(a.annual_income, 1) * 0.5 THEN 12
                  WHEN b.total_existing_debt > greatest(a.annual_income, 1) * 0.3 THEN 5 ELSE 0 END
           + CASE WHEN l.loan_amount > a.annual_income * 0.8 THEN 8 ELSE 0 END
           + CASE WHEN l.tenure_months >= 120 THEN 5 WHEN l.tenure_months >= 60 THEN 2 ELSE 0 END, 1), 95) AS h
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id JOIN b ON l.applicant_id = b.applicant_id
),
g AS (
    SELECT loan_type, income_band, count(*) AS loans, sum(loan_amount) AS exposure,
           CAST(sum(CAST(loan_amount * 100 AS HUGEINT) * h) AS HUGEINT) AS el4,
           CAST(sum(loan_amount) * 100 AS HUGEINT) AS exp_c
    FROM j GROUP BY 1, 2
),
u AS (SELECT *, CASE WHEN el4 < 0 THEN -((2 * (-el4) + 100) // 200) ELSE (2 * el4 + 100) // 200 END AS el_c FROM g)
SELECT loan_type, income_band, loans, CAST(exposure AS DECIMAL(22, 2)) AS exposure, el_c / 100.0 AS expected_loss,
       CASE WHEN exp_c = 0 THEN NULL
            WHEN (el_c < 0) <> (exp_c < 0) THEN -((20000 * abs(el_c) + abs(exp_c)) // (2 * abs(exp_c))) / 100.0
            ELSE ((20000 * abs(el_c) + abs(exp_c)) // (2 * abs(exp_c))) / 100.0 END AS expected_loss_pct
FROM u
