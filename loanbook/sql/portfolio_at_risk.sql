-- Principal owed at each month end, and the part of it on loans over 30 and 90 days past due.
WITH r AS (SELECT DISTINCT * FROM repayments),
l AS (
    SELECT DISTINCT loan_id, loan_type, loan_amount FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND loan_amount IS NOT NULL
),
months AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS t(m)
),
g AS (
    SELECT month_end, l.loan_id, l.loan_type,
           greatest(l.loan_amount - coalesce(sum(amount_paid) FILTER (WHERE paid_date <= month_end), 0), 0) AS owed,
           coalesce(datediff('day', min(due_date) FILTER (
               WHERE due_date <= month_end AND (paid_date IS NULL OR paid_date > month_end)), month_end), 0) AS days
    FROM months CROSS JOIN l JOIN r ON r.loan_id = l.loan_id
    GROUP BY month_end, l.loan_id, l.loan_type, l.loan_amount
    HAVING min(due_date) <= month_end
),
t AS (
    SELECT month_end, loan_type, count(*) AS loans, CAST(sum(owed) AS DECIMAL(22, 2)) AS outstanding,
           CAST(coalesce(sum(owed) FILTER (WHERE days > 30), 0) AS DECIMAL(22, 2)) AS at_risk_30,
           CAST(coalesce(sum(owed) FILTER (WHERE days > 90), 0) AS DECIMAL(22, 2)) AS at_risk_90
    FROM g GROUP BY month_end, loan_type
)
SELECT *, round(100 * at_risk_30::DOUBLE / nullif(outstanding, 0)::DOUBLE, 2) AS par30_pct,
       round(100 * at_risk_90::DOUBLE / nullif(outstanding, 0)::DOUBLE, 2) AS par90_pct
FROM t
