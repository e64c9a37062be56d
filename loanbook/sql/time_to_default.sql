WITH book AS (
    SELECT DISTINCT * FROM loans WHERE loan_status IS DISTINCT FROM 'Denied'
),
months AS (
    SELECT b.loan_id, b.loan_type, coalesce(b.default_flag, false) AS defaulted,
           lower(trim(r.payment_status, ' \t\n\r' || chr(160))) = 'missed' AS missed,
           CAST(floor((r.due_date - b.application_date) / 30) AS INTEGER) AS month
    FROM book b JOIN (SELECT DISTINCT * FROM repayments) r USING (loan_id)
),
ends AS (
    SELECT loan_id, loan_type, min(month) FILTER (defaulted AND missed) AS failed, max(month) AS last
    FROM months WHERE month BETWEEN 1 AND 120 GROUP BY ALL
),
calendar AS (
    SELECT loan_type, unnest(generate_series(1, max(coalesce(failed, last)))) AS month FROM ends GROUP BY loan_type
),
counted AS (
    SELECT c.loan_type, c.month,
           count(*) FILTER (coalesce(failed, last) >= c.month) AS at_risk,
           count(*) FILTER (failed = c.month) AS defaults
    FROM calendar c JOIN ends e USING (loan_type) GROUP BY ALL
)
SELECT loan_type, CAST(month AS INTEGER) AS month_on_book, at_risk, defaults,
       product(1 - defaults / at_risk) OVER (PARTITION BY loan_type ORDER BY month) AS survival
FROM counted
