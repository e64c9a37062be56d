-- First missed due date of each defaulted loan, in instalments and days from application.
WITH l AS (SELECT DISTINCT * FROM loans WHERE default_flag),
m AS (
    SELECT loan_id, min(due_date) AS first_missed_due FROM repayments
    WHERE lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'missed' GROUP BY loan_id
)
SELECT l.loan_id, m.first_missed_due,
       CAST(round(datediff('day', l.application_date, m.first_missed_due) / 30.0) AS INTEGER) AS instalment,
       CAST(datediff('day', l.application_date, m.first_missed_due) AS INTEGER) AS days_to_first_miss
FROM l LEFT JOIN m ON l.loan_id = m.loan_id
