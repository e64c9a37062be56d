-- Post-load check as (check, tbl, value, detail): row counts of the five tables, the overall
-- default rate, and the ten-row loan preview (value = loan amount, detail = name | type | status).
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT count(*) AS n, sum(CASE WHEN default_flag THEN 1 ELSE 0 END) AS d FROM l),
p AS (
    SELECT a.full_name, l.loan_type, l.loan_amount, l.loan_status
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
    ORDER BY l.loan_id
    LIMIT 10
)
SELECT 'row_count' AS "check", 'loan_officer' AS tbl, CAST(count(*) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS detail FROM loan_officer
UNION ALL SELECT 'row_count', 'applicants', CAST(count(*) AS DOUBLE), NULL FROM applicants
UNION ALL SELECT 'row_count', 'credit_bureau', CAST(count(*) AS DOUBLE), NULL FROM credit_bureau
UNION ALL SELECT 'row_count', 'loans', CAST(count(*) AS DOUBLE), NULL FROM loans
UNION ALL SELECT 'row_count', 'repayments', CAST(count(*) AS DOUBLE), NULL FROM repayments
UNION ALL SELECT 'total_loans', 'loans', CAST(n AS DOUBLE), NULL FROM g
UNION ALL SELECT 'defaults', 'loans', CAST(d AS DOUBLE), NULL FROM g
UNION ALL SELECT 'default_rate_pct', 'loans',
          CASE WHEN n = 0 THEN NULL ELSE ((20000 * d + n) // (2 * n)) / 100.0 END, NULL FROM g
UNION ALL SELECT 'preview', 'loans', CAST(loan_amount AS DOUBLE), concat_ws(' | ', full_name, loan_type, loan_status) FROM p
