-- Payments by the day on which they came in. Copies count once and are set aside.
WITH first AS (SELECT DISTINCT * FROM payment_feed)
SELECT received_on, a.payments, a.collected, b.arrived - a.payments AS set_aside
FROM (SELECT CAST(received_at AS DATE) AS received_on, count(*) AS payments, CAST(sum(amount_paid) AS DECIMAL(22, 2)) AS collected
      FROM first GROUP BY 1) a
JOIN (SELECT CAST(received_at AS DATE) AS received_on, count(*) AS arrived FROM payment_feed GROUP BY 1) b USING (received_on)
