-- Monthly default rate by application month and the mean of up to three present months.
WITH l AS (SELECT DISTINCT * FROM loans),
m AS (
    SELECT CAST(date_trunc('month', application_date) AS DATE) AS loan_month, count(*) AS total_loans,
           count(*) FILTER (WHERE default_flag) AS defaults
    FROM l GROUP BY 1
),
h AS (SELECT *, (20000 * defaults + total_loans) // (2 * total_loans) AS rate_h FROM m),
w AS (
    SELECT *,
           sum(rate_h) OVER (ORDER BY loan_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(*) OVER (ORDER BY loan_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
    FROM h
)
SELECT loan_month, total_loans, defaults, rate_h / 100.0 AS default_rate_pct,
       ((2 * s3 + c3) // (2 * c3)) / 100.0 AS rolling_3m_default_rate
FROM w
ORDER BY loan_month
