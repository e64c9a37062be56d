-- Mean gap of reported to expected credit score by reported score band.
WITH j AS (
    SELECT b.credit_score,
           6500000000 + CAST(a.annual_income * 100 AS HUGEINT) * 5
             - CAST(b.missed_payments_count AS HUGEINT) * 200000000
             - CAST(b.bankruptcies AS HUGEINT) * 800000000 AS raw
    FROM credit_bureau b JOIN applicants a ON b.applicant_id = a.applicant_id
),
e AS (
    SELECT credit_score,
           credit_score - CAST(CASE WHEN raw < 3000000000 THEN 3000000000 WHEN raw > 9000000000 THEN 9000000000 ELSE raw END // 10000000 AS INTEGER) AS score_gap
    FROM j
),
g AS (
    SELECT CASE WHEN credit_score < 500 THEN '1. Very Poor (< 500)'
                WHEN credit_score < 600 THEN '2. Poor (500-599)'
                WHEN credit_score < 700 THEN '3. Fair (600-699)'
                WHEN credit_score < 750 THEN '4. Good (700-749)'
                ELSE '5. Excellent (750+)' END AS credit_band,
           count(*) AS pulls, CAST(sum(score_gap) AS HUGEINT) AS sg,
           count(*) FILTER (WHERE abs(score_gap) > 100) AS large_gaps
    FROM e WHERE score_gap IS NOT NULL GROUP BY 1
)
SELECT credit_band, pulls,
       CASE WHEN sg < 0 THEN -((20 * (-sg) + pulls) // (2 * pulls)) / 10.0
            ELSE ((20 * sg + pulls) // (2 * pulls)) / 10.0 END AS avg_gap,
       large_gaps
FROM g
