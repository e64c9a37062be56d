-- Monthly applications, denials and days to approval by loan type.
WITH l AS (SELECT DISTINCT * FROM loans),
s AS (
    SELECT *, coalesce(lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'denied', false) AS den FROM l
),
d AS (
    SELECT *, CASE WHEN NOT den AND approval_date IS NOT NULL
                   THEN datediff('day', application_date, approval_date) END AS days
    FROM s
),
g AS (
    SELECT CAST(date_trunc('month', application_date) AS DATE) AS loan_month, loan_type,
           count(*) AS applications, count(*) FILTER (WHERE den) AS denied,
           CAST(sum(days) AS HUGEINT) AS sd, count(days) AS nd, max(days) AS mx
    FROM d GROUP BY 1, 2
)
SELECT loan_month, loan_type, applications, denied,
       ((20000 * denied + applications) // (2 * applications)) / 100.0 AS denial_pct,
       CASE WHEN nd = 0 THEN NULL
            WHEN sd < 0 THEN -((200 * (-sd) + nd) // (2 * nd)) / 100.0
            ELSE ((200 * sd + nd) // (2 * nd)) / 100.0 END AS avg_days_to_approval,
       CAST(mx AS INTEGER) AS max_days_to_approval
FROM g
