-- Collected amount per paid date. A day is closed once payments of more than 30 days later have come in.
WITH r AS (SELECT DISTINCT * FROM repayments WHERE paid_date IS NOT NULL)
SELECT paid_date, count(*) AS payments, CAST(sum(amount_paid) AS DECIMAL(22, 2)) AS collected,
       paid_date < (SELECT max(paid_date) FROM r) - INTERVAL 30 DAY AS closed
FROM r
GROUP BY paid_date
