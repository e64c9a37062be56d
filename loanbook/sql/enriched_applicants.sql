-- Title case: strip Unicode white space, then upper-case each letter at the start or after a
-- non-letter and lower-case every other letter.
-- Cleaned applicants joined to cleaned bureau pulls with DTI (rounded half to even, NumPy way),
-- credit band and income band on right-closed intervals.
WITH a AS (
SELECT applicant_id,
       array_to_string(list_transform(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS full_name,
       CASE WHEN age < 18 THEN 18 WHEN age > 75 THEN 75 ELSE age END AS age,
       gender,
       array_to_string(list_transform(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS city,
       array_to_string(list_transform(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT
           regexp_matches(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS states,
       employment_type,
       CAST(CASE WHEN annual_income < 150000 THEN 150000 WHEN annual_income > 10000000 THEN 10000000
                 ELSE annual_income END AS DECIMAL(12, 2)) AS annual_income,
       education_level, years_employed, marital_status
FROM applicants
),
b AS (
SELECT bureau_id, applicant_id,
       CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 900 THEN 900 ELSE credit_score END AS credit_score,
       CASE WHEN existing_loans_count < 0 THEN 0 ELSE existing_loans_count END AS existing_loans_count,
       CAST(CASE WHEN total_existing_debt < 0 THEN 0 ELSE total_existing_debt END AS DECIMAL(12, 2)) AS total_existing_debt,
       CASE WHEN missed_payments_count < 0 THEN 0 ELSE missed_payments_count END AS missed_payments_count,
       CASE WHEN bankruptcies < 0 THEN 0 ELSE bankruptcies END AS bankruptcies,
       bureau_pull_date
FROM credit_bureau
)
SELECT a.*, b.bureau_id, b.credit_score, b.existing_loans_count, b.total_existing_debt, b.missed_payments_count,
       b.bankruptcies, b.bureau_pull_date,
       CASE WHEN a.annual_income = 0 THEN NULL
            ELSE round_even(CAST(b.total_existing_debt AS DOUBLE) / CAST(a.annual_income AS DOUBLE) * 10000.0, 0) / 10000.0
       END AS dti_ratio,
       CASE WHEN b.credit_score > 299 AND b.credit_score <= 499 THEN 'Very Poor'
            WHEN b.credit_score > 499 AND b.credit_score <= 599 THEN 'Poor'
            WHEN b.credit_score > 599 AND b.credit_score <= 699 THEN 'Fair'
            WHEN b.credit_score > 699 AND b.credit_score <= 749 THEN 'Good'
            WHEN b.credit_score > 749 AND b.credit_score <= 900 THEN 'Excellent' END AS credit_band,
       CASE WHEN a.annual_income <= 0 THEN NULL WHEN a.annual_income <= 300000 THEN '< 3L'
            WHEN a.annual_income <= 600000 THEN '3L-6L' WHEN a.annual_income <= 1000000 THEN '6L-10L'
            WHEN a.annual_income <= 2000000 THEN '10L-20L' WHEN a.annual_income > 2000000 THEN '> 20L' END AS income_band
FROM a JOIN b ON a.applicant_id = b.applicant_id
