-- Principal still owed as of 2024-12-31 on loans not exactly 'Denied' with an amount.
WITH l AS (
    SELECT DISTINCT * FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND loan_amount IS NOT NULL
),
r AS (
    SELECT loan_id, sum(amount_paid) AS collected
    FROM (SELECT DISTINCT * FROM repayments) WHERE paid_date <= DATE '2024-12-31' GROUP BY loan_id
)
SELECT l.loan_id, l.loan_amount, CAST(coalesce(r.collected, 0) AS DECIMAL(22, 2)) AS collected,
       CAST(greatest(l.loan_amount - coalesce(r.collected, 0), 0) AS DECIMAL(22, 2)) AS outstanding
FROM l LEFT JOIN r ON l.loan_id = r.loan_id
