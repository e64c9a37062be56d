-- Loans with at least three missed rows: the third-earliest missed due date and the total missed.
WITH r AS (SELECT DISTINCT * FROM repayments),
m AS (SELECT loan_id, due_date FROM r WHERE lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'missed'),
k AS (SELECT loan_id, due_date, row_number() OVER (PARTITION BY loan_id ORDER BY due_date) AS rn,
             count(*) OVER (PARTITION BY loan_id) AS total FROM m)
SELECT loan_id, due_date AS alert_due, total AS missed_so_far FROM k WHERE rn = 3
