-- Paid, late and missed counts, amount paid and last due date per loan over distinct repayment ids.
WITH r AS (SELECT DISTINCT * FROM repayments),
s AS (SELECT *, lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) AS st FROM r)
SELECT loan_id, count(*) AS payments, count(*) FILTER (WHERE st = 'paid') AS paid,
       count(*) FILTER (WHERE st = 'late') AS late, count(*) FILTER (WHERE st = 'missed') AS missed,
       CAST(sum(amount_paid) AS DECIMAL(22, 2)) AS amount_paid, max(due_date) AS last_due
FROM s GROUP BY loan_id
