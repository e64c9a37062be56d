-- NULLs in every required column, one row per (table, column), zero rows included.
SELECT 'loan_officer' AS tbl, 'officer_id' AS column_name, count(*) FILTER (WHERE officer_id IS NULL) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'branch' AS column_name, count(*) FILTER (WHERE branch IS NULL) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'region' AS column_name, count(*) FILTER (WHERE region IS NULL) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'joined_date' AS column_name, count(*) FILTER (WHERE joined_date IS NULL) AS violations FROM loan_officer
UNION ALL SELECT 'applicants' AS tbl, 'applicant_id' AS column_name, count(*) FILTER (WHERE applicant_id IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'states' AS column_name, count(*) FILTER (WHERE states IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'employment_type' AS column_name, count(*) FILTER (WHERE employment_type IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'annual_income' AS column_name, count(*) FILTER (WHERE annual_income IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'education_level' AS column_name, count(*) FILTER (WHERE education_level IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'years_employed' AS column_name, count(*) FILTER (WHERE years_employed IS NULL) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NULL) AS violations FROM applicants
UNION ALL SELECT 'credit_bureau' AS tbl, 'bureau_id' AS column_name, count(*) FILTER (WHERE bureau_id IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'applicant_id' AS column_name, count(*) FILTER (WHERE applicant_id IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'credit_score' AS column_name, count(*) FILTER (WHERE credit_score IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'existing_loans_count' AS column_name, count(*) FILTER (WHERE existing_loans_count IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'total_existing_debt' AS column_name, count(*) FILTER (WHERE total_existing_debt IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'missed_payments_count' AS column_name, count(*) FILTER (WHERE missed_payments_count IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'bankruptcies' AS column_name, count(*) FILTER (WHERE bankruptcies IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'credit_bureau' AS tbl, 'bureau_pull_date' AS column_name, count(*) FILTER (WHERE bureau_pull_date IS NULL) AS violations FROM credit_bureau
UNION ALL SELECT 'loans' AS tbl, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'applicant_id' AS column_name, count(*) FILTER (WHERE applicant_id IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'officer_id' AS column_name, count(*) FILTER (WHERE officer_id IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'loan_type' AS column_name, count(*) FILTER (WHERE loan_type IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'loan_amount' AS column_name, count(*) FILTER (WHERE loan_amount IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'interest_rate' AS column_name, count(*) FILTER (WHERE interest_rate IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'tenure_months' AS column_name, count(*) FILTER (WHERE tenure_months IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'application_date' AS column_name, count(*) FILTER (WHERE application_date IS NULL) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'default_flag' AS column_name, count(*) FILTER (WHERE default_flag IS NULL) AS violations FROM loans
UNION ALL SELECT 'repayments' AS tbl, 'repayment_id' AS column_name, count(*) FILTER (WHERE repayment_id IS NULL) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'due_date' AS column_name, count(*) FILTER (WHERE due_date IS NULL) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'amount_due' AS column_name, count(*) FILTER (WHERE amount_due IS NULL) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'amount_paid' AS column_name, count(*) FILTER (WHERE amount_paid IS NULL) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'payment_status' AS column_name, count(*) FILTER (WHERE payment_status IS NULL) AS violations FROM repayments
UNION ALL SELECT 'ml_scores' AS tbl, 'score_id' AS column_name, count(*) FILTER (WHERE score_id IS NULL) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'applicant_id' AS column_name, count(*) FILTER (WHERE applicant_id IS NULL) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'default_probability' AS column_name, count(*) FILTER (WHERE default_probability IS NULL) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'risk_tier' AS column_name, count(*) FILTER (WHERE risk_tier IS NULL) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'model_version' AS column_name, count(*) FILTER (WHERE model_version IS NULL) AS violations FROM ml_scores
