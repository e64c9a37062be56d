-- Mean paid, late and missed instalments per loan by loan type and default flag.
WITH l AS (SELECT DISTINCT * FROM loans),
r AS (SELECT DISTINCT * FROM repayments),
p AS (
    SELECT l.loan_id, l.loan_type, l.default_flag, count(*) AS payments,
           count(*) FILTER (WHERE r.payment_status = 'Paid') AS on_time,
           count(*) FILTER (WHERE r.payment_status = 'Late') AS late,
           count(*) FILTER (WHERE r.payment_status = 'Missed') AS missed
    FROM l JOIN r ON l.loan_id = r.loan_id
    GROUP BY l.loan_id, l.loan_type, l.default_flag
),
q AS (SELECT *, (20000 * missed + payments) // (2 * payments) AS rate_h FROM p)
SELECT loan_type, default_flag, count(*) AS loan_count,
       ((20 * sum(payments) + count(*)) // (2 * count(*))) / 10.0 AS avg_payments_made,
       ((20 * sum(on_time) + count(*)) // (2 * count(*))) / 10.0 AS avg_on_time,
       ((20 * sum(late) + count(*)) // (2 * count(*))) / 10.0 AS avg_late,
       ((20 * sum(missed) + count(*)) // (2 * count(*))) / 10.0 AS avg_missed,
       ((2 * sum(rate_h) + count(*)) // (2 * count(*))) / 100.0 AS avg_missed_rate_pct
FROM q
GROUP BY loan_type, default_flag
ORDER BY loan_type, default_flag DESC
