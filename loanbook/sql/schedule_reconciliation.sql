-- Contractual schedule to 2024-12-31 against recorded repayments, per scheduled loan.
WITH l AS (
    SELECT DISTINCT * FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND tenure_months >= 1 AND loan_amount IS NOT NULL
),
c AS (SELECT *, CAST(loan_amount * 100 AS HUGEINT) AS cents FROM l),
s AS (
    SELECT loan_id, CAST(application_date + CAST(30 * k AS INTEGER) AS DATE) AS due_date,
           CASE WHEN cents < 0 THEN -((2 * (-cents) + tenure_months) // (2 * tenure_months))
                ELSE (2 * cents + tenure_months) // (2 * tenure_months) END AS due_c
    FROM c, LATERAL (SELECT unnest(generate_series(1, tenure_months)) AS k)
),
sched AS (SELECT * FROM s WHERE due_date <= DATE '2024-12-31'),
r AS (SELECT DISTINCT * FROM repayments),
plan AS (SELECT loan_id, count(*) AS scheduled, sum(due_c) AS due_c FROM sched GROUP BY loan_id),
rec AS (SELECT loan_id, count(*) AS recorded, sum(amount_paid) AS paid FROM r GROUP BY loan_id),
mat AS (
    SELECT s.loan_id, count(*) AS matched FROM sched s
    WHERE EXISTS (SELECT 1 FROM r WHERE r.loan_id = s.loan_id AND r.due_date = s.due_date)
    GROUP BY s.loan_id
),
ext AS (
    SELECT r.loan_id, count(*) AS extra FROM r
    WHERE NOT EXISTS (SELECT 1 FROM sched s WHERE s.loan_id = r.loan_id AND s.due_date = r.due_date)
    GROUP BY r.loan_id
)
SELECT p.loan_id, p.scheduled, coalesce(rec.recorded, 0) AS recorded, coalesce(mat.matched, 0) AS matched,
       p.scheduled - coalesce(mat.matched, 0) AS missing, coalesce(ext.extra, 0) AS extra,
       CAST(p.due_c / 100.0 AS DECIMAL(22, 2)) AS amount_scheduled,
       CAST(coalesce(rec.paid, 0) AS DECIMAL(22, 2)) AS amount_paid
FROM plan p
LEFT JOIN rec ON p.loan_id = rec.loan_id
LEFT JOIN mat ON p.loan_id = mat.loan_id
LEFT JOIN ext ON p.loan_id = ext.loan_id
