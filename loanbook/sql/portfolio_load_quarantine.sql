-- Rows loaded and quarantined per table: cleaned, exact repeats dropped; a row is held back when it
-- breaks a row rule, shares its key with a different row, or refers to a parent row not loaded.
WITH c_loan_officer AS (SELECT DISTINCT * FROM (SELECT officer_id, array_to_string(list_transform(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS full_name, array_to_string(list_transform(string_split(regexp_replace(branch, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(branch, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS branch, array_to_string(list_transform(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(region, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS region, joined_date FROM loan_officer)),
f_loan_officer AS (SELECT *, ((coalesce(officer_id IS NULL, false) OR coalesce(full_name IS NULL, false) OR coalesce(branch IS NULL, false) OR coalesce(region IS NULL, false) OR coalesce(joined_date IS NULL, false) OR coalesce(length(full_name) > 100, false) OR coalesce(length(branch) > 100, false) OR coalesce(length(region) > 50, false)) OR coalesce(officer_id IN (SELECT officer_id FROM c_loan_officer GROUP BY officer_id HAVING count(*) > 1), false)) AS bad FROM c_loan_officer),
ok_loan_officer AS (SELECT * FROM f_loan_officer WHERE NOT bad),
c_applicants AS (SELECT DISTINCT * FROM (SELECT applicant_id, array_to_string(list_transform(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(full_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS full_name, CASE WHEN age < 18 THEN 18 WHEN age > 75 THEN 75 ELSE age END AS age, gender, array_to_string(list_transform(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS city, array_to_string(list_transform(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(regexp_replace(states, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '')[i - 1], '^\p{L}$') THEN upper(c) ELSE lower(c) END), '') AS states, employment_type, CAST(CASE WHEN annual_income < 150000 THEN 150000 WHEN annual_income > 10000000 THEN 10000000 ELSE annual_income END AS DECIMAL(12,2)) AS annual_income, education_level, years_employed, marital_status FROM applicants)),
f_applicants AS (SELECT *, ((coalesce(applicant_id IS NULL, false) OR coalesce(full_name IS NULL, false) OR coalesce(age IS NULL, false) OR coalesce(gender IS NULL, false) OR coalesce(city IS NULL, false) OR coalesce(states IS NULL, false) OR coalesce(employment_type IS NULL, false) OR coalesce(annual_income IS NULL, false) OR coalesce(education_level IS NULL, false) OR coalesce(years_employed IS NULL, false) OR coalesce(marital_status IS NULL, false) OR coalesce(gender NOT IN ('Male', 'Female', 'Other'), false) OR coalesce(education_level NOT IN ('Graduate', 'Post-Graduate', 'Other'), false) OR coalesce(employment_type NOT IN ('Self', 'Salaried', 'Business Owner'), false) OR coalesce(marital_status NOT IN ('Married', 'Divorced', 'Single', 'Widowed'), false) OR coalesce(age < 18, false) OR coalesce(age > 75, false) OR coalesce(years_employed < 0, false) OR coalesce(length(full_name) > 100, false) OR coalesce(length(city) > 100, false) OR coalesce(length(states) > 100, false) OR coalesce(length(employment_type) > 50, false) OR coalesce(length(marital_status) > 50, false) OR coalesce(abs(annual_income) >= 10000000000, false)) OR coalesce(applicant_id IN (SELECT applicant_id FROM c_applicants GROUP BY applicant_id HAVING count(*) > 1), false)) AS bad FROM c_applicants),
ok_applicants AS (SELECT * FROM f_applicants WHERE NOT bad),
c_credit_bureau AS (SELECT DISTINCT * FROM (SELECT bureau_id, applicant_id, CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 900 THEN 900 ELSE credit_score END AS credit_score, CASE WHEN existing_loans_count < 0 THEN 0 ELSE existing_loans_count END AS existing_loans_count, CAST(CASE WHEN total_existing_debt < 0 THEN 0 ELSE total_existing_debt END AS DECIMAL(12,2)) AS total_existing_debt, CASE WHEN missed_payments_count < 0 THEN 0 ELSE missed_payments_count END AS missed_payments_count, CASE WHEN bankruptcies < 0 THEN 0 ELSE bankruptcies END AS bankruptcies, bureau_pull_date FROM credit_bureau)),
f_credit_bureau AS (SELECT *, ((coalesce(bureau_id IS NULL, false) OR coalesce(applicant_id IS NULL, false) OR coalesce(credit_score IS NULL, false) OR coalesce(existing_loans_count IS NULL, false) OR coalesce(total_existing_debt IS NULL, false) OR coalesce(missed_payments_count IS NULL, false) OR coalesce(bankruptcies IS NULL, false) OR coalesce(bureau_pull_date IS NULL, false) OR coalesce(credit_score < 300, false) OR coalesce(credit_score > 900, false) OR coalesce(abs(total_existing_debt) >= 10000000000, false)) OR coalesce(bureau_id IN (SELECT bureau_id FROM c_credit_bureau GROUP BY bureau_id HAVING count(*) > 1), false) OR (applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM ok_applicants WHERE applicant_id IS NOT NULL))) AS bad FROM c_credit_bureau),
ok_credit_bureau AS (SELECT * FROM f_credit_bureau WHERE NOT bad),
c_loans AS (SELECT DISTINCT * FROM (SELECT loan_id, applicant_id, officer_id, loan_type, CAST(CASE WHEN loan_amount < 10000 THEN 10000 ELSE loan_amount END AS DECIMAL(12,2)) AS loan_amount, CAST(CASE WHEN interest_rate < 5 THEN 5 WHEN interest_rate > 30 THEN 30 ELSE interest_rate END AS DECIMAL(5,2)) AS interest_rate, tenure_months, application_date, CASE WHEN regexp_replace(loan_status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'Denied' THEN NULL ELSE approval_date END AS approval_date, regexp_replace(loan_status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS loan_status, default_flag FROM loans)),
f_loans AS (SELECT *, ((coalesce(loan_id IS NULL, false) OR coalesce(applicant_id IS NULL, false) OR coalesce(officer_id IS NULL, false) OR coalesce(loan_type IS NULL, false) OR coalesce(loan_amount IS NULL, false) OR coalesce(interest_rate IS NULL, false) OR coalesce(tenure_months IS NULL, false) OR coalesce(application_date IS NULL, false) OR coalesce(default_flag IS NULL, false) OR coalesce(loan_status NOT IN ('Approved', 'Defaulted', 'Denied', 'Closed'), false) OR coalesce(length(loan_type) > 100, false) OR coalesce(abs(loan_amount) >= 10000000000, false) OR coalesce(abs(interest_rate) >= 1000, false) OR coalesce((loan_status = 'Denied' AND approval_date IS NOT NULL), false)) OR coalesce(loan_id IN (SELECT loan_id FROM c_loans GROUP BY loan_id HAVING count(*) > 1), false) OR (applicant_id IS NOT NULL AND applicant_id NOT IN (SELECT applicant_id FROM ok_applicants WHERE applicant_id IS NOT NULL)) OR (officer_id IS NOT NULL AND officer_id NOT IN (SELECT officer_id FROM ok_loan_officer WHERE officer_id IS NOT NULL))) AS bad FROM c_loans),
ok_loans AS (SELECT * FROM f_loans WHERE NOT bad),
c_repayments AS (SELECT DISTINCT * FROM (SELECT repayment_id, loan_id, due_date, CASE WHEN payment_status = 'Missed' THEN NULL ELSE paid_date END AS paid_date, CAST(CASE WHEN amount_due < 0 THEN 0 ELSE amount_due END AS DECIMAL(12,2)) AS amount_due, CAST(CASE WHEN payment_status = 'Missed' THEN 0 WHEN amount_paid < 0 THEN 0 ELSE amount_paid END AS DECIMAL(12,2)) AS amount_paid, payment_status FROM repayments)),
f_repayments AS (SELECT *, ((coalesce(repayment_id IS NULL, false) OR coalesce(loan_id IS NULL, false) OR coalesce(due_date IS NULL, false) OR coalesce(amount_due IS NULL, false) OR coalesce(amount_paid IS NULL, false) OR coalesce(payment_status IS NULL, false) OR coalesce(length(payment_status) > 20, false) OR coalesce(abs(amount_due) >= 100000000, false) OR coalesce(abs(amount_paid) >= 100000000, false)) OR coalesce(repayment_id IN (SELECT repayment_id FROM c_repayments GROUP BY repayment_id HAVING count(*) > 1), false) OR (loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM ok_loans WHERE loan_id IS NOT NULL))) AS bad FROM c_repayments),
ok_repayments AS (SELECT * FROM f_repayments WHERE NOT bad)
SELECT 'loan_officer' AS tbl, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined FROM f_loan_officer
UNION ALL SELECT 'applicants' AS tbl, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined FROM f_applicants
UNION ALL SELECT 'credit_bureau' AS tbl, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined FROM f_credit_bureau
UNION ALL SELECT 'loans' AS tbl, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined FROM f_loans
UNION ALL SELECT 'repayments' AS tbl, count(*) FILTER (WHERE NOT bad) AS rows_written, count(*) FILTER (WHERE bad) AS rows_quarantined FROM f_repayments
