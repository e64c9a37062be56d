-- Child rows whose non-NULL reference matches no parent key, and the distinct such keys.
SELECT 'credit_bureau' AS tbl, 'applicant_id' AS column_name, 'applicants' AS parent,
       count(*) AS violations, count(DISTINCT applicant_id) AS distinct_keys
FROM credit_bureau WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
UNION ALL
SELECT 'loans', 'applicant_id', 'applicants', count(*), count(DISTINCT applicant_id)
FROM loans WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
UNION ALL
SELECT 'loans', 'officer_id', 'loan_officer', count(*), count(DISTINCT officer_id)
FROM loans WHERE officer_id IS NOT NULL AND officer_id NOT IN (SELECT officer_id FROM loan_officer WHERE officer_id IS NOT NULL)
UNION ALL
SELECT 'repayments', 'loan_id', 'loans', count(*), count(DISTINCT loan_id)
FROM repayments WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
UNION ALL
SELECT 'ml_scores', 'loan_id', 'loans', count(*), count(DISTINCT loan_id)
FROM ml_scores WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL)
UNION ALL
SELECT 'ml_scores', 'applicant_id', 'applicants', count(*), count(DISTINCT applicant_id)
FROM ml_scores WHERE applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM applicants WHERE applicant_id IS NOT NULL)
