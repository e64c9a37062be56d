-- Money in order of payment settles each loan's instalments in order of due date.
WITH r AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN payment_status = 'Missed' THEN NULL ELSE paid_date END AS paid_date,
        greatest(amount_due, 0) AS amount_due,
        CASE WHEN payment_status = 'Missed' THEN 0 ELSE greatest(amount_paid, 0) END AS amount_paid)
    FROM repayments WHERE loan_id IN (SELECT loan_id FROM loans)
),
i AS (
    SELECT *, sum(amount_due) OVER (PARTITION BY loan_id ORDER BY due_date, repayment_id) AS reaches
    FROM r WHERE amount_due > 0
),
m AS (
    SELECT loan_id, paid_date, sum(sum(amount_paid)) OVER (PARTITION BY loan_id ORDER BY paid_date) AS total
    FROM r WHERE amount_paid > 0 AND paid_date IS NOT NULL GROUP BY loan_id, paid_date
),
t AS (SELECT loan_id, max(total) AS total FROM m GROUP BY loan_id),
s AS (
    SELECT i.repayment_id, min(m.paid_date) AS settled_on
    FROM i JOIN m ON i.loan_id = m.loan_id AND m.total >= i.reaches GROUP BY i.repayment_id
)
SELECT i.repayment_id, i.loan_id, i.due_date, CAST(i.amount_due AS DECIMAL(12, 2)) AS amount_due,
       CAST(greatest(0, least(i.amount_due, coalesce(t.total, 0) - i.reaches + i.amount_due)) AS DECIMAL(12, 2)) AS allocated,
       s.settled_on, CAST(datediff('day', i.due_date, s.settled_on) AS INTEGER) AS days_late
FROM i LEFT JOIN t ON i.loan_id = t.loan_id LEFT JOIN s ON i.repayment_id = s.repayment_id
