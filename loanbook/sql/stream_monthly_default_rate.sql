-- Monthly application counts and default rate over distinct loans.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT CAST(date_trunc('month', application_date) AS DATE) AS loan_month, count(*) AS total_loans,
             count(*) FILTER (WHERE default_flag) AS defaults FROM l GROUP BY 1)
SELECT loan_month, total_loans, defaults, ((20000 * defaults + total_loans) // (2 * total_loans)) / 100.0 AS default_rate_pct
FROM g
