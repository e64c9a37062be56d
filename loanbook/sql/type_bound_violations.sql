-- Values too long (in characters) or too wide for the target column types; NULL passes.
SELECT 'loan_officer' AS tbl, 'full_name' AS column_name, count(*) FILTER (WHERE length(full_name) > 100) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'branch' AS column_name, count(*) FILTER (WHERE length(branch) > 100) AS violations FROM loan_officer
UNION ALL SELECT 'loan_officer' AS tbl, 'region' AS column_name, count(*) FILTER (WHERE length(region) > 50) AS violations FROM loan_officer
UNION ALL SELECT 'applicants' AS tbl, 'full_name' AS column_name, count(*) FILTER (WHERE length(full_name) > 100) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'city' AS column_name, count(*) FILTER (WHERE length(city) > 100) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'states' AS column_name, count(*) FILTER (WHERE length(states) > 100) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'employment_type' AS column_name, count(*) FILTER (WHERE length(employment_type) > 50) AS violations FROM applicants
UNION ALL SELECT 'applicants' AS tbl, 'marital_status' AS column_name, count(*) FILTER (WHERE length(marital_status) > 50) AS violations FROM applicants
UNION ALL SELECT 'loans' AS tbl, 'loan_type' AS column_name, count(*) FILTER (WHERE length(loan_type) > 100) AS violations FROM loans
UNION ALL SELECT 'repayments' AS tbl, 'payment_status' AS column_name, count(*) FILTER (WHERE length(payment_status) > 20) AS violations FROM repayments
UNION ALL SELECT 'ml_scores' AS tbl, 'risk_tier' AS column_name, count(*) FILTER (WHERE length(risk_tier) > 20) AS violations FROM ml_scores
UNION ALL SELECT 'ml_scores' AS tbl, 'model_version' AS column_name, count(*) FILTER (WHERE length(model_version) > 20) AS violations FROM ml_scores
UNION ALL SELECT 'applicants' AS tbl, 'annual_income' AS column_name, count(*) FILTER (WHERE abs(annual_income) >= 10000000000) AS violations FROM applicants
UNION ALL SELECT 'credit_bureau' AS tbl, 'total_existing_debt' AS column_name, count(*) FILTER (WHERE abs(total_existing_debt) >= 10000000000) AS violations FROM credit_bureau
UNION ALL SELECT 'loans' AS tbl, 'loan_amount' AS column_name, count(*) FILTER (WHERE abs(loan_amount) >= 10000000000) AS violations FROM loans
UNION ALL SELECT 'loans' AS tbl, 'interest_rate' AS column_name, count(*) FILTER (WHERE abs(interest_rate) >= 1000) AS violations FROM loans
UNION ALL SELECT 'repayments' AS tbl, 'amount_due' AS column_name, count(*) FILTER (WHERE abs(amount_due) >= 100000000) AS violations FROM repayments
UNION ALL SELECT 'repayments' AS tbl, 'amount_paid' AS column_name, count(*) FILTER (WHERE abs(amount_paid) >= 100000000) AS violations FROM repayments
UNION ALL SELECT 'ml_scores' AS tbl, 'default_probability' AS column_name, count(*) FILTER (WHERE abs(default_probability) >= 10) AS violations FROM ml_scores
