WITH due AS (SELECT DISTINCT repayment_id, due_date, amount_due FROM repayments WHERE due_date >= DATE '2022-01-01'),
paid AS (SELECT DISTINCT repayment_id, received_at, amount_paid FROM payment_feed),
now AS (SELECT max(received_at) AS latest FROM payment_feed),
pairs AS (
    SELECT d.repayment_id, due_date, amount_due, received_at, amount_paid FROM due d JOIN paid p
    ON d.repayment_id = p.repayment_id AND received_at BETWEEN due_date - INTERVAL 60 DAYS AND due_date + INTERVAL 60 DAYS
)
SELECT repayment_id, 'matched' AS outcome, due_date, amount_due, received_at, amount_paid FROM pairs
UNION ALL
SELECT repayment_id, 'unpaid', due_date, amount_due, NULL, NULL FROM due, now
WHERE latest > due_date + INTERVAL 60 DAYS AND repayment_id NOT IN (SELECT repayment_id FROM pairs)
UNION ALL
SELECT repayment_id, 'no instalment', NULL, NULL, received_at, amount_paid FROM paid, now
WHERE latest > received_at + INTERVAL 60 DAYS AND repayment_id NOT IN (SELECT repayment_id FROM pairs)
