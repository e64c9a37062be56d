-- Per officer: (loan, pull) pairs checked against the pricing rule, and those outside it.
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT l.officer_id, CAST(l.interest_rate AS DOUBLE) AS rate,
           CASE l.loan_type WHEN 'Personal' THEN 12.0 WHEN 'Home' THEN 8.5 WHEN 'Auto' THEN 9.5
                            WHEN 'Education' THEN 10.0 END AS base,
           CASE WHEN b.credit_score IS NULL THEN NULL WHEN b.credit_score < 550 THEN 4.0
                WHEN b.credit_score < 650 THEN 2.0 WHEN b.credit_score < 750 THEN 0.5 ELSE 0.0 END AS lo,
           CASE WHEN b.credit_score IS NULL THEN NULL WHEN b.credit_score < 550 THEN 6.0
                WHEN b.credit_score < 650 THEN 4.0 WHEN b.credit_score < 750 THEN 2.0 ELSE 0.0 END AS hi
    FROM l JOIN credit_bureau b ON l.applicant_id = b.applicant_id
),
c AS (
    SELECT officer_id, rate, base + lo AS rmin, base + hi AS rmax FROM j
    WHERE (rate BETWEEN base + lo AND base + hi) IS NOT NULL
      AND officer_id IN (SELECT officer_id FROM loan_officer)
),
g AS (
    SELECT officer_id, count(*) AS checked, count(*) FILTER (WHERE rate < rmin) AS below,
           count(*) FILTER (WHERE rate > rmax) AS above
    FROM c GROUP BY officer_id
)
SELECT officer_id, checked, below, above,
       ((20000 * (below + above) + checked) // (2 * checked)) / 100.0 AS exception_pct
FROM g
