-- Values outside the declared categorical domains; NULL passes, case and spaces count.
SELECT 'applicants' AS tbl, 'gender' AS column_name, count(*) FILTER (WHERE gender NOT IN ('Male', 'Female', 'Other')) AS violations FROM applicants
UNION ALL SELECT 'applicants', 'education_level', count(*) FILTER (WHERE education_level NOT IN ('Graduate', 'Post-Graduate', 'Other')) FROM applicants
UNION ALL SELECT 'applicants', 'employment_type', count(*) FILTER (WHERE employment_type NOT IN ('Self', 'Salaried', 'Business Owner')) FROM applicants
UNION ALL SELECT 'applicants', 'marital_status', count(*) FILTER (WHERE marital_status NOT IN ('Married', 'Divorced', 'Single', 'Widowed')) FROM applicants
UNION ALL SELECT 'loans', 'loan_status', count(*) FILTER (WHERE loan_status NOT IN ('Approved', 'Defaulted', 'Denied', 'Closed')) FROM loans
UNION ALL SELECT 'ml_scores', 'risk_tier', count(*) FILTER (WHERE risk_tier NOT IN ('Low', 'Medium', 'High', 'Very High')) FROM ml_scores
