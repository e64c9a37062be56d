-- Each loan's latest bureau pull dated on or before its application (ties: largest id).
WITH l AS (SELECT DISTINCT * FROM loans),
c AS (
    SELECT l.loan_id, l.applicant_id, l.application_date, b.bureau_id, b.bureau_pull_date, b.credit_score,
           b.total_existing_debt, b.missed_payments_count, b.bankruptcies,
           row_number() OVER (PARTITION BY l.loan_id
                              ORDER BY b.bureau_pull_date DESC NULLS LAST, b.bureau_id DESC NULLS LAST) AS rn
    FROM l LEFT JOIN credit_bureau b
      ON b.applicant_id = l.applicant_id AND b.bureau_pull_date <= l.application_date
)
SELECT loan_id, applicant_id, application_date, bureau_id, bureau_pull_date, credit_score,
       total_existing_debt, missed_payments_count, bankruptcies
FROM c WHERE rn = 1
