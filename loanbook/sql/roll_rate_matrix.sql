-- Transitions between delinquency buckets at consecutive month ends, 2019-01 to 2024-12.
WITH me AS (
    SELECT CAST(last_day(d) AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS d)
),
r AS (SELECT DISTINCT loan_id, due_date, paid_date FROM repayments WHERE loan_id IN (SELECT loan_id FROM loans)),
fd AS (SELECT loan_id, min(due_date) AS first_due FROM r GROUP BY loan_id),
grid AS (SELECT fd.loan_id, me.month_end FROM fd JOIN me ON fd.first_due <= me.month_end),
unpaid AS (
    SELECT g.loan_id, g.month_end, min(r.due_date) AS oldest
    FROM grid g JOIN r ON r.loan_id = g.loan_id AND r.due_date <= g.month_end
                       AND (r.paid_date IS NULL OR r.paid_date > g.month_end)
    GROUP BY g.loan_id, g.month_end
),
st AS (
    SELECT g.loan_id, g.month_end, coalesce(datediff('day', u.oldest, g.month_end), 0) AS dpd
    FROM grid g LEFT JOIN unpaid u ON g.loan_id = u.loan_id AND g.month_end = u.month_end
),
b AS (
    SELECT loan_id, month_end,
           CASE WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
                WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket
    FROM st
),
t AS (
    SELECT lag(bucket) OVER (PARTITION BY loan_id ORDER BY month_end) AS from_bucket, bucket AS to_bucket FROM b
),
g AS (SELECT from_bucket, to_bucket, count(*) AS transitions FROM t WHERE from_bucket IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(transitions) OVER (PARTITION BY from_bucket) AS out_of FROM g)
SELECT from_bucket, to_bucket, transitions,
       ((20000 * transitions + out_of) // (2 * out_of)) / 100.0 AS share_pct
FROM w
