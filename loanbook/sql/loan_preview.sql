-- The ten joined loans with the smallest loan_id.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT a.full_name, a.annual_income, l.loan_type, l.loan_amount, l.loan_status, l.default_flag
FROM l JOIN applicants a ON l.applicant_id = a.applicant_id
ORDER BY l.loan_id
LIMIT 10
