-- Pricing rule range per (loan, bureau pull): base by type plus a spread by score.
WITH l AS (SELECT DISTINCT * FROM loans),
j AS (
    SELECT l.loan_id, b.bureau_id, CAST(l.interest_rate AS DOUBLE) AS rate,
           CASE l.loan_type WHEN 'Personal' THEN 12.0 WHEN 'Home' THEN 8.5 WHEN 'Auto' THEN 9.5
                            WHEN 'Education' THEN 10.0 END AS base,
           CASE WHEN b.credit_score IS NULL THEN NULL WHEN b.credit_score < 550 THEN 4.0
                WHEN b.credit_score < 650 THEN 2.0 WHEN b.credit_score < 750 THEN 0.5 ELSE 0.0 END AS lo,
           CASE WHEN b.credit_score IS NULL THEN NULL WHEN b.credit_score < 550 THEN 6.0
                WHEN b.credit_score < 650 THEN 4.0 WHEN b.credit_score < 750 THEN 2.0 ELSE 0.0 END AS hi
    FROM l JOIN credit_bureau b ON l.applicant_id = b.applicant_id
)
SELECT loan_id, bureau_id, CAST(base + lo AS DOUBLE) AS rate_min, CAST(base + hi AS DOUBLE) AS rate_max,
       rate BETWEEN base + lo AND base + hi AS rate_in_range
FROM j
