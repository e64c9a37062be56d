-- One row per repayment_id (replays are exact copies).
SELECT DISTINCT * FROM repayments
