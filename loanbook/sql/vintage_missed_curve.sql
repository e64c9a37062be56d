-- Share of each application-quarter cohort with a missed payment by month on book 1..120.
WITH l AS (SELECT DISTINCT * FROM loans WHERE loan_status IS NULL OR loan_status <> 'Denied'),
c AS (SELECT loan_id, CAST(date_trunc('quarter', application_date) AS DATE) AS cohort, application_date FROM l),
mr AS (
    SELECT c.loan_id, c.cohort,
           CAST(round(datediff('day', c.application_date, r.due_date) / 30.0) AS INTEGER) AS mob
    FROM c JOIN repayments r ON c.loan_id = r.loan_id
    WHERE lower(regexp_replace(r.payment_status, '^\s+|\s+$', '', 'g')) = 'missed'
),
fm AS (SELECT loan_id, cohort, min(mob) AS first_mob FROM mr WHERE mob BETWEEN 1 AND 120 GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS loans FROM c GROUP BY cohort),
grid AS (SELECT cohort, loans, CAST(m AS INTEGER) AS month_on_book FROM sizes, range(1, 121) t(m)),
curve AS (
    SELECT g.cohort, g.month_on_book, g.loans,
           (SELECT count(*) FROM fm WHERE fm.cohort = g.cohort AND fm.first_mob <= g.month_on_book) AS missed_loans
    FROM grid g
)
SELECT cohort, month_on_book, loans, missed_loans,
       ((20000 * missed_loans + loans) // (2 * loans)) / 100.0 AS missed_pct
FROM curve
