-- Each applicant's borrowing over distinct loan rows; statuses trimmed, case ignored.
WITH l AS (
    SELECT DISTINCT * FROM loans WHERE applicant_id IN (SELECT applicant_id FROM applicants)
),
s AS (SELECT *, lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) AS st FROM l)
SELECT applicant_id, count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(22, 2)) AS total_amount,
       count(*) FILTER (WHERE st = 'approved') AS active,
       count(*) FILTER (WHERE default_flag) AS defaulted,
       count(*) FILTER (WHERE st = 'denied') AS denied,
       min(application_date) AS first_application, max(application_date) AS last_application
FROM s
GROUP BY applicant_id
