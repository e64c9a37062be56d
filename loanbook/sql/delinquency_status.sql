-- Days past due and bucket as of 2024-12-31 from the oldest unpaid instalment.
WITH r AS (
    SELECT DISTINCT * FROM repayments
    WHERE due_date <= DATE '2024-12-31' AND loan_id IN (SELECT loan_id FROM loans)
),
g AS (
    SELECT loan_id,
           min(due_date) FILTER (WHERE paid_date IS NULL OR paid_date > DATE '2024-12-31') AS oldest_unpaid_due
    FROM r GROUP BY loan_id
),
d AS (
    SELECT *, CAST(coalesce(datediff('day', oldest_unpaid_due, DATE '2024-12-31'), 0) AS INTEGER) AS days_past_due
    FROM g
)
SELECT loan_id, oldest_unpaid_due, days_past_due,
       CASE WHEN days_past_due <= 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
            WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM d
