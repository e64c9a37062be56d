-- The 100 loans with the most missed instalments (at least three), then missed amount.
WITH r AS (SELECT DISTINCT * FROM repayments),
m AS (
    SELECT loan_id, count(*) AS missed, CAST(sum(amount_due) AS DECIMAL(22, 2)) AS missed_amount
    FROM r WHERE lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'missed'
    GROUP BY loan_id HAVING count(*) >= 3
),
l AS (SELECT DISTINCT loan_id, applicant_id FROM loans),
j AS (SELECT m.*, l.applicant_id FROM m JOIN l ON m.loan_id = l.loan_id)
SELECT CAST(row_number() OVER (ORDER BY j.missed DESC, j.missed_amount DESC, j.loan_id) AS INTEGER) AS queue_rank,
       j.loan_id, j.applicant_id, a.full_name, j.missed, j.missed_amount
FROM j LEFT JOIN applicants a ON j.applicant_id = a.applicant_id
ORDER BY queue_rank
LIMIT 100
