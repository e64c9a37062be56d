-- Each officer's approved book (status present, not exactly 'Denied'), ranked within region.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NOT NULL AND loan_status <> 'Denied'),
g AS (
    SELECT o.officer_id, o.full_name AS officer_name, o.region, count(*) AS total_approved,
           count(*) FILTER (WHERE l.default_flag) AS defaults,
           CAST(sum(l.loan_amount) * 100 AS HUGEINT) AS amt, count(l.loan_amount) AS amt_n,
           CAST(sum(l.interest_rate) * 100 AS HUGEINT) AS r, count(l.interest_rate) AS rn
    FROM l JOIN loan_officer o ON l.officer_id = o.officer_id
    GROUP BY o.officer_id, o.full_name, o.region
),
s AS (
    SELECT officer_name, region, total_approved, defaults,
           ((20000 * defaults + total_approved) // (2 * total_approved)) / 100.0 AS default_rate_pct,
           CASE WHEN amt_n = 0 THEN NULL
                WHEN amt < 0 THEN -((2 * (-amt) + amt_n) // (2 * amt_n)) / 100.0
                ELSE ((2 * amt + amt_n) // (2 * amt_n)) / 100.0 END AS avg_loan_size,
           CASE WHEN rn = 0 THEN NULL ELSE ((2 * r + rn) // (2 * rn)) / 100.0 END AS avg_interest_rate
    FROM g
)
SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY default_rate_pct DESC) AS INTEGER) AS risk_rank_in_region
FROM s
ORDER BY region, risk_rank_in_region
