-- The 50 riskiest (applicant, bureau pull) records by five flags, with a global rank.
WITH c AS (
    SELECT a.applicant_id, a.full_name, a.employment_type, a.annual_income, b.credit_score, b.bureau_id,
           b.missed_payments_count, b.bankruptcies,
           CAST(b.total_existing_debt * 100 AS HUGEINT) AS debt_c, CAST(a.annual_income * 100 AS HUGEINT) AS inc_c
    FROM applicants a JOIN credit_bureau b ON a.applicant_id = b.applicant_id
),
d AS (
    SELECT *,
           CASE WHEN debt_c IS NULL OR inc_c IS NULL OR inc_c = 0 THEN NULL
                WHEN (debt_c < 0) <> (inc_c < 0)
                    THEN -((2 * abs(debt_c) * 10000 + abs(inc_c)) // (2 * abs(inc_c))) / 10000.0
                ELSE ((2 * abs(debt_c) * 10000 + abs(inc_c)) // (2 * abs(inc_c))) / 10000.0 END AS dti_ratio
    FROM c
),
f AS (
    SELECT *,
           CAST(coalesce(credit_score < 600, false) AS INTEGER)
         + CAST(coalesce(dti_ratio > 0.4, false) AS INTEGER)
         + CAST(coalesce(missed_payments_count > 2, false) AS INTEGER)
         + CAST(coalesce(bankruptcies > 0, false) AS INTEGER)
         + CAST(coalesce(annual_income < 300000, false) AS INTEGER) AS total_risk_flags
    FROM d
),
r AS (SELECT *, rank() OVER (ORDER BY total_risk_flags DESC, credit_score ASC NULLS LAST) AS rk FROM f)
SELECT applicant_id, full_name, employment_type, annual_income, credit_score, dti_ratio,
       missed_payments_count, bankruptcies, total_risk_flags,
       CASE WHEN total_risk_flags >= 4 THEN 'Very High' WHEN total_risk_flags = 3 THEN 'High'
            WHEN total_risk_flags = 2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       CAST(rk AS INTEGER) AS overall_risk_rank
FROM r
ORDER BY total_risk_flags DESC, credit_score ASC NULLS LAST, applicant_id, bureau_id
LIMIT 50
