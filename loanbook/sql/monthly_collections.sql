-- Amount due and collected per due month, for repayments of known loans.
WITH r AS (SELECT DISTINCT * FROM repayments WHERE loan_id IN (SELECT loan_id FROM loans)),
g AS (
    SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, count(*) AS instalments,
           CAST(sum(amount_due) AS DECIMAL(22, 2)) AS amount_due,
           CAST(sum(amount_paid) AS DECIMAL(22, 2)) AS amount_paid,
           count(*) FILTER (WHERE lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'missed') AS missed
    FROM r GROUP BY 1
),
c AS (
    SELECT *, CAST(amount_paid * 100 AS HUGEINT) AS p, CAST(amount_due * 100 AS HUGEINT) AS d FROM g
)
SELECT due_month, instalments, amount_due, amount_paid,
       CASE WHEN d = 0 THEN NULL
            WHEN (p < 0) <> (d < 0) THEN -((20000 * abs(p) + abs(d)) // (2 * abs(d))) / 100.0
            ELSE ((20000 * abs(p) + abs(d)) // (2 * abs(d))) / 100.0 END AS collection_pct,
       missed
FROM c
