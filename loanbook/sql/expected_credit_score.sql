-- Expected score 650 + income/1L·5 − 20·missed − 80·bankruptcies, clipped to [300, 900],
-- truncated; in exact integer arithmetic (units of 1e-7 points).
WITH j AS (
    SELECT b.bureau_id, b.applicant_id, b.credit_score,
           6500000000 + CAST(a.annual_income * 100 AS HUGEINT) * 5
             - CAST(b.missed_payments_count AS HUGEINT) * 200000000
             - CAST(b.bankruptcies AS HUGEINT) * 800000000 AS raw
    FROM credit_bureau b JOIN applicants a ON b.applicant_id = a.applicant_id
),
e AS (SELECT *, CAST(CASE WHEN raw < 3000000000 THEN 3000000000 WHEN raw > 9000000000 THEN 9000000000 ELSE raw END // 10000000 AS INTEGER) AS expected_score FROM j)
SELECT bureau_id, applicant_id, expected_score, CAST(credit_score - expected_score AS INTEGER) AS score_gap
FROM e
