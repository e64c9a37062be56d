-- Default rate by credit-score band with running and cumulative share of defaults.
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT CASE WHEN b.credit_score < 500 THEN '1. Very Poor (< 500)'
                WHEN b.credit_score < 600 THEN '2. Poor (500-599)'
                WHEN b.credit_score < 700 THEN '3. Fair (600-699)'
                WHEN b.credit_score < 750 THEN '4. Good (700-749)'
                ELSE '5. Excellent (750+)' END AS credit_band,
           l.default_flag, l.interest_rate
    FROM l JOIN credit_bureau b ON l.applicant_id = b.applicant_id
),
g AS (
    SELECT credit_band, count(*) AS total_loans, count(*) FILTER (WHERE default_flag) AS defaults,
           CAST(sum(interest_rate) * 100 AS HUGEINT) AS r, count(interest_rate) AS rn
    FROM j GROUP BY credit_band
),
w AS (
    SELECT *, sum(defaults) OVER (ORDER BY credit_band) AS running, sum(defaults) OVER () AS alld FROM g
)
SELECT credit_band, total_loans, defaults,
       ((20000 * defaults + total_loans) // (2 * total_loans)) / 100.0 AS default_rate_pct,
       CASE WHEN rn = 0 THEN NULL ELSE ((2 * r + rn) // (2 * rn)) / 100.0 END AS avg_interest_rate,
       CAST(running AS BIGINT) AS running_total_defaults,
       CASE WHEN alld = 0 THEN NULL ELSE ((20000 * running + alld) // (2 * alld)) / 100.0 END AS cumulative_default_pct
FROM w
ORDER BY credit_band
