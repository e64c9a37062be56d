-- The five validation rules counted on the raw tables, repeats included.
SELECT 'applicants' AS tbl, 'negative_income' AS rule, count(*) FILTER (WHERE annual_income < 0) AS violations FROM applicants
UNION ALL SELECT 'credit_bureau', 'score_out_of_range', count(*) FILTER (WHERE credit_score < 300 OR credit_score > 900) FROM credit_bureau
UNION ALL SELECT 'loans', 'negative_loan_amount', count(*) FILTER (WHERE loan_amount < 0) FROM loans
UNION ALL SELECT 'loans', 'null_default_flag', count(*) FILTER (WHERE default_flag IS NULL) FROM loans
UNION ALL SELECT 'loans', 'denied_with_approval', count(*) FILTER (WHERE loan_status = 'Denied' AND approval_date IS NOT NULL) FROM loans
