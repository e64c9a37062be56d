-- Repayments with amounts floored at zero; rows marked exactly 'Missed' paid nothing.
SELECT repayment_id, loan_id, due_date,
       CASE WHEN payment_status = 'Missed' THEN NULL ELSE paid_date END AS paid_date,
       CAST(CASE WHEN amount_due < 0 THEN 0 ELSE amount_due END AS DECIMAL(12, 2)) AS amount_due,
       CAST(CASE WHEN payment_status = 'Missed' THEN 0 WHEN amount_paid < 0 THEN 0 ELSE amount_paid END AS DECIMAL(12, 2)) AS amount_paid,
       payment_status
FROM repayments
