-- Sizing rule range per loan: income × type multiplier × [0.5, 1.2], rounded half up.
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT l.loan_id, l.loan_amount,
           a.annual_income * CASE l.loan_type WHEN 'Home' THEN 5.0 WHEN 'Auto' THEN 1.5
                                              WHEN 'Personal' THEN 0.8 WHEN 'Education' THEN 1.2 END AS base
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
),
r AS (
    SELECT loan_id, loan_amount,
           CAST(round(base * 0.5, 2) AS DECIMAL(14, 2)) AS amount_min,
           CAST(round(base * 1.2, 2) AS DECIMAL(14, 2)) AS amount_max
    FROM j
)
SELECT loan_id, amount_min, amount_max, loan_amount BETWEEN amount_min AND amount_max AS amount_in_range
FROM r
