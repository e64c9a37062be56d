WITH rows AS (SELECT DISTINCT * FROM repayments),
paid AS (SELECT DISTINCT loan_id, received_at FROM payment_feed JOIN rows USING (repayment_id)),
silences AS (
    SELECT loan_id, received_at AS silent_since, received_at + INTERVAL 60 DAYS AS alert_at,
           lead(received_at) OVER (PARTITION BY loan_id ORDER BY received_at) AS next
    FROM paid
)
SELECT s.loan_id, silent_since, alert_at, count(*) AS instalments_due
FROM silences s JOIN rows r ON s.loan_id = r.loan_id AND due_date > CAST(silent_since AS DATE) AND due_date <= CAST(alert_at AS DATE)
WHERE (next IS NULL OR next > alert_at) AND alert_at < (SELECT max(received_at) FROM payment_feed)
GROUP BY ALL
