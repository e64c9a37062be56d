-- Every (table, key, rule) broken by a distinct stored row, checked before cleaning.
SELECT DISTINCT tbl, key_value, rule FROM (
    SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'not_null:officer_id' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE officer_id IS NULL
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'not_null:full_name' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE full_name IS NULL
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'not_null:branch' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE branch IS NULL
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'not_null:region' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE region IS NULL
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'not_null:joined_date' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE joined_date IS NULL
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'bounds:full_name' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE length(full_name) > 100
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'bounds:branch' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE length(branch) > 100
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'bounds:region' AS rule FROM (SELECT DISTINCT * FROM loan_officer) WHERE length(region) > 50
    UNION ALL SELECT 'loan_officer' AS tbl, officer_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM loan_officer) GROUP BY officer_id HAVING count(*) > 1
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:applicant_id' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE applicant_id IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:full_name' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE full_name IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:age' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE age IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:gender' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE gender IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:city' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE city IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:states' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE states IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:employment_type' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE employment_type IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:annual_income' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE annual_income IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:education_level' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE education_level IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:years_employed' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE years_employed IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'not_null:marital_status' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE marital_status IS NULL
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'domain:gender' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE gender NOT IN ('Male', 'Female', 'Other')
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'domain:education_level' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE education_level NOT IN ('Graduate', 'Post-Graduate', 'Other')
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'domain:employment_type' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE employment_type NOT IN ('Self', 'Salaried', 'Business Owner')
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'domain:marital_status' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE marital_status NOT IN ('Married', 'Divorced', 'Single', 'Widowed')
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'range:age' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE age < 18 OR age > 75
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'range:years_employed' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE years_employed < 0
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:full_name' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE length(full_name) > 100
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:city' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE length(city) > 100
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:states' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE length(states) > 100
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:employment_type' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE length(employment_type) > 50
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:marital_status' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE length(marital_status) > 50
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'bounds:annual_income' AS rule FROM (SELECT DISTINCT * FROM applicants) WHERE abs(annual_income) >= 10000000000
    UNION ALL SELECT 'applicants' AS tbl, applicant_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM applicants) GROUP BY applicant_id HAVING count(*) > 1
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:bureau_id' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE bureau_id IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:applicant_id' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE applicant_id IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:credit_score' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE credit_score IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:existing_loans_count' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE existing_loans_count IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:total_existing_debt' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE total_existing_debt IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:missed_payments_count' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE missed_payments_count IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:bankruptcies' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE bankruptcies IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'not_null:bureau_pull_date' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE bureau_pull_date IS NULL
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'range:credit_score' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE credit_score < 300 OR credit_score > 900
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'bounds:total_existing_debt' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE abs(total_existing_debt) >= 10000000000
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'orphan:applicant_id' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
    UNION ALL SELECT 'credit_bureau' AS tbl, bureau_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM credit_bureau) GROUP BY bureau_id HAVING count(*) > 1
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:loan_id' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE loan_id IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:applicant_id' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE applicant_id IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:officer_id' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE officer_id IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:loan_type' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE loan_type IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:loan_amount' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE loan_amount IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:interest_rate' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE interest_rate IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:tenure_months' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE tenure_months IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:application_date' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE application_date IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'not_null:default_flag' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE default_flag IS NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'domain:loan_status' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE loan_status NOT IN ('Approved', 'Defaulted', 'Denied', 'Closed')
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'bounds:loan_type' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE length(loan_type) > 100
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'bounds:loan_amount' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE abs(loan_amount) >= 10000000000
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'bounds:interest_rate' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE abs(interest_rate) >= 1000
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'orphan:applicant_id' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'orphan:officer_id' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT officer_id FROM loan_officer WHERE officer_id IS NOT NULL)
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'denied_with_approval' AS rule FROM (SELECT DISTINCT * FROM loans) WHERE loan_status = 'Denied' AND approval_date IS NOT NULL
    UNION ALL SELECT 'loans' AS tbl, loan_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM loans) GROUP BY loan_id HAVING count(*) > 1
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:repayment_id' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE repayment_id IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:loan_id' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE loan_id IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:due_date' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE due_date IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:amount_due' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE amount_due IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:amount_paid' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE amount_paid IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'not_null:payment_status' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE payment_status IS NULL
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'bounds:payment_status' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE length(payment_status) > 20
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'bounds:amount_due' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE abs(amount_due) >= 100000000
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'bounds:amount_paid' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE abs(amount_paid) >= 100000000
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'orphan:loan_id' AS rule FROM (SELECT DISTINCT * FROM repayments) WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'repayments' AS tbl, repayment_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM repayments) GROUP BY repayment_id HAVING count(*) > 1
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:score_id' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE score_id IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:loan_id' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE loan_id IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:applicant_id' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE applicant_id IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:default_probability' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE default_probability IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:risk_tier' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE risk_tier IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'not_null:model_version' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE model_version IS NULL
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'domain:risk_tier' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE risk_tier NOT IN ('Low', 'Medium', 'High', 'Very High')
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'bounds:risk_tier' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE length(risk_tier) > 20
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'bounds:model_version' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE length(model_version) > 20
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'bounds:default_probability' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE abs(default_probability) >= 10
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'orphan:loan_id' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'orphan:applicant_id' AS rule FROM (SELECT DISTINCT * FROM ml_scores) WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
    UNION ALL SELECT 'ml_scores' AS tbl, score_id AS key_value, 'duplicate_key' AS rule FROM (SELECT DISTINCT * FROM ml_scores) GROUP BY score_id HAVING count(*) > 1
)
