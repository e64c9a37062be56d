-- One copy of each exactly repeated repayment row.
SELECT DISTINCT * FROM repayments
