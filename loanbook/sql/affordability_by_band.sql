-- Mean instalment-to-income ratio and share above 40% by income band and loan type, over the
-- enriched loans of the cleaned portfolio.
WITH pt AS (
WITH ls AS (SELECT *, regexp_replace(loan_status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS st FROM loans),
cl AS (
    SELECT loan_id, applicant_id, officer_id, loan_type,
           CAST(CASE WHEN loan_amount < 10000 THEN 10000 ELSE loan_amount END AS DECIMAL(12, 2)) AS loan_amount,
           CAST(CASE WHEN interest_rate < 5 THEN 5 WHEN interest_rate > 30 THEN 30 ELSE interest_rate END AS DECIMAL(5, 2)) AS interest_rate,
           tenure_months, application_date,
           CASE WHEN st = 'Denied' THEN NULL ELSE approval_date END AS approval_date,
           st AS loan_status, default_flag
    FROM ls
),
ca AS (
    SELECT applicant_id,
           CAST(CASE WHEN annual_income < 150000 THEN 150000 WHEN annual_income > 10000000 THEN 10000000
                     ELSE annual_income END AS DECIMAL(12, 2)) AS annual_income
    FROM applicants
),
cb AS (
    SELECT applicant_id,
           CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 900 THEN 900 ELSE credit_score END AS credit_score,
           CASE WHEN total_existing_debt < 0 THEN 0 ELSE total_existing_debt END AS total_existing_debt,
           CASE WHEN missed_payments_count < 0 THEN 0 ELSE missed_payments_count END AS missed_payments_count,
           CASE WHEN bankruptcies < 0 THEN 0 ELSE bankruptcies END AS bankruptcies
    FROM credit_bureau
),
ea AS (
    SELECT ca.applicant_id, ca.annual_income, cb.credit_score, cb.missed_payments_count, cb.bankruptcies,
           round_even(CAST(cb.total_existing_debt AS DOUBLE) / CAST(ca.annual_income AS DOUBLE) * 10000.0, 0) / 10000.0 AS dti_ratio,
           CASE WHEN cb.credit_score > 299 AND cb.credit_score <= 499 THEN 'Very Poor'
                WHEN cb.credit_score > 499 AND cb.credit_score <= 599 THEN 'Poor'
                WHEN cb.credit_score > 599 AND cb.credit_score <= 699 THEN 'Fair'
                WHEN cb.credit_score > 699 AND cb.credit_score <= 749 THEN 'Good'
                WHEN cb.credit_score > 749 AND cb.credit_score <= 900 THEN 'Excellent' END AS credit_band,
           CASE WHEN ca.annual_income <= 0 THEN NULL WHEN ca.annual_income <= 300000 THEN '< 3L'
                WHEN ca.annual_income <= 600000 THEN '3L-6L' WHEN ca.annual_income <= 1000000 THEN '6L-10L'
                WHEN ca.annual_income <= 2000000 THEN '10L-20L' WHEN ca.annual_income > 2000000 THEN '> 20L' END AS income_band
    FROM ca JOIN cb ON ca.applicant_id = cb.applicant_id
),
j AS (
    SELECT cl.*, ea.annual_income, ea.dti_ratio, ea.credit_score, ea.credit_band, ea.income_band,
           ea.missed_payments_count, ea.bankruptcies,
           round_even(CAST(cl.loan_amount AS DOUBLE) / CAST(ea.annual_income AS DOUBLE) * 10000.0, 0) / 10000.0 AS lti_ratio,
           CAST(cl.interest_rate AS DOUBLE) / 100.0 / 12.0 AS r
    FROM cl JOIN ea ON cl.applicant_id = ea.applicant_id
),
e AS (
    SELECT *, round_even(CAST(loan_amount AS DOUBLE) * r * pow(r + 1.0, CAST(tenure_months AS DOUBLE))
                         / (pow(r + 1.0, CAST(tenure_months AS DOUBLE)) - 1.0) * 100.0, 0) / 100.0 AS estimated_emi
    FROM j
)
SELECT loan_id, applicant_id, officer_id, loan_type, loan_amount, interest_rate, tenure_months, application_date,
       approval_date, loan_status, default_flag, annual_income, dti_ratio, credit_score, credit_band, income_band,
       missed_payments_count, bankruptcies, lti_ratio, estimated_emi,
       round_even(estimated_emi / (CAST(annual_income AS DOUBLE) / 12.0) * 10000.0, 0) / 10000.0 AS emi_to_income_ratio,
       round_even(((900 - credit_score) * CAST(0.4 AS DOUBLE) + dti_ratio * 100.0 * CAST(0.3 AS DOUBLE)
                   + lti_ratio * 100.0 * CAST(0.2 AS DOUBLE) + (missed_payments_count * 10) * CAST(0.1 AS DOUBLE)) * 100.0, 0) / 100.0
           AS rule_based_risk_score
FROM e
)
SELECT income_band, loan_type, count(*) AS loans, round(avg(emi_to_income_ratio), 4) AS avg_emi_to_income,
       ((20000 * count(*) FILTER (WHERE emi_to_income_ratio > 0.4) + count(*)) // (2 * count(*))) / 100.0 AS pct_over_40
FROM pt WHERE emi_to_income_ratio IS NOT NULL AND income_band IS NOT NULL
GROUP BY income_band, loan_type
