-- Contractual instalments of loans not exactly 'Denied' (NULL status kept).
WITH l AS (
    SELECT DISTINCT * FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND tenure_months >= 1 AND loan_amount IS NOT NULL
),
c AS (SELECT *, CAST(loan_amount * 100 AS HUGEINT) AS cents FROM l)
SELECT loan_id, CAST(k AS INTEGER) AS instalment,
       CAST(application_date + CAST(30 * k AS INTEGER) AS DATE) AS due_date,
       CAST(CASE WHEN cents < 0 THEN -((2 * (-cents) + tenure_months) // (2 * tenure_months))
                 ELSE (2 * cents + tenure_months) // (2 * tenure_months) END / 100.0 AS DECIMAL(12, 2)) AS amount_due,
       coalesce(default_flag, false) AND k > (2 * tenure_months) // 5 AS past_default_cutoff
FROM c, LATERAL (SELECT unnest(generate_series(1, tenure_months)) AS k)
