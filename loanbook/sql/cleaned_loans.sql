-- Loans with the amount floored at 10,000, the rate clipped to 5-30, the status stripped of
-- Unicode white space, and no approval date on a loan whose stripped status is 'Denied'.
WITH s AS (SELECT *, regexp_replace(loan_status, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS st FROM loans)
SELECT loan_id, applicant_id, officer_id, loan_type,
       CAST(CASE WHEN loan_amount < 10000 THEN 10000 ELSE loan_amount END AS DECIMAL(12, 2)) AS loan_amount,
       CAST(CASE WHEN interest_rate < 5 THEN 5 WHEN interest_rate > 30 THEN 30 ELSE interest_rate END AS DECIMAL(5, 2)) AS interest_rate,
       tenure_months, application_date,
       CASE WHEN st = 'Denied' THEN NULL ELSE approval_date END AS approval_date,
       st AS loan_status, default_flag
FROM s
