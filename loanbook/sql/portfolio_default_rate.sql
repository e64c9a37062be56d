-- Overall loans, defaults and default rate over distinct loan rows.
WITH l AS (SELECT DISTINCT * FROM loans),
g AS (SELECT count(*) AS total_loans, sum(CASE WHEN default_flag THEN 1 ELSE 0 END) AS defaults FROM l)
SELECT total_loans, CAST(defaults AS BIGINT) AS defaults,
       CASE WHEN total_loans = 0 THEN NULL
            ELSE ((20000 * defaults + total_loans) // (2 * total_loans)) / 100.0 END AS default_rate_pct
FROM g
