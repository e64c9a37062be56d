-- Loans (not exactly 'Denied') that missed a payment in months on book 1..3, by application
-- quarter and loan type.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NULL OR loan_status <> 'Denied'),
c AS (SELECT loan_id, loan_type, CAST(date_trunc('quarter', application_date) AS DATE) AS cohort, application_date FROM l),
e AS (
    SELECT DISTINCT c.loan_id
    FROM c JOIN repayments r ON c.loan_id = r.loan_id
    WHERE lower(regexp_replace(r.payment_status, '^\s+|\s+$', '', 'g')) = 'missed'
      AND CAST(round(datediff('day', c.application_date, r.due_date) / 30.0) AS INTEGER) BETWEEN 1 AND 3
),
g AS (
    SELECT c.cohort, c.loan_type, count(*) AS loans, count(e.loan_id) AS early_defaults
    FROM c LEFT JOIN e ON c.loan_id = e.loan_id
    GROUP BY c.cohort, c.loan_type
)
SELECT cohort, loan_type, loans, early_defaults,
       ((20000 * early_defaults + loans) // (2 * loans)) / 100.0 AS early_default_pct
FROM g
