-- Stored rows of the five loaded tables.
SELECT 'loan_officer' AS tbl, count(*) AS row_count FROM loan_officer
UNION ALL SELECT 'applicants', count(*) FROM applicants
UNION ALL SELECT 'credit_bureau', count(*) FROM credit_bureau
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'repayments', count(*) FROM repayments
