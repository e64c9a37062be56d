-- Primary-key values stored in two or more rows, and whether those rows are identical.
WITH k AS (
    SELECT 'loan_officer' AS tbl, officer_id AS key_value, count(*) AS copies,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_officer d WHERE d.officer_id = t.officer_id)) AS variants
    FROM loan_officer t GROUP BY officer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'applicants', applicant_id, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM applicants d WHERE d.applicant_id = t.applicant_id))
    FROM applicants t GROUP BY applicant_id HAVING count(*) > 1
    UNION ALL
    SELECT 'credit_bureau', bureau_id, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_bureau d WHERE d.bureau_id = t.bureau_id))
    FROM credit_bureau t GROUP BY bureau_id HAVING count(*) > 1
    UNION ALL
    SELECT 'loans', loan_id, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM loans d WHERE d.loan_id = t.loan_id))
    FROM loans t GROUP BY loan_id HAVING count(*) > 1
    UNION ALL
    SELECT 'repayments', repayment_id, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM repayments d WHERE d.repayment_id = t.repayment_id))
    FROM repayments t GROUP BY repayment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'ml_scores', score_id, count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ml_scores d WHERE d.score_id = t.score_id))
    FROM ml_scores t GROUP BY score_id HAVING count(*) > 1
)
SELECT tbl, key_value, copies, variants = 1 AS identical FROM k
