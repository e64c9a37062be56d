-- Bureau pulls with debt and counts floored at zero and the score clipped to 300-900.
SELECT bureau_id, applicant_id,
       CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 900 THEN 900 ELSE credit_score END AS credit_score,
       CASE WHEN existing_loans_count < 0 THEN 0 ELSE existing_loans_count END AS existing_loans_count,
       CAST(CASE WHEN total_existing_debt < 0 THEN 0 ELSE total_existing_debt END AS DECIMAL(12, 2)) AS total_existing_debt,
       CASE WHEN missed_payments_count < 0 THEN 0 ELSE missed_payments_count END AS missed_payments_count,
       CASE WHEN bankruptcies < 0 THEN 0 ELSE bankruptcies END AS bankruptcies,
       bureau_pull_date
FROM credit_bureau
