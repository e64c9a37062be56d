-- Default rate by a loan's position among its applicant's loans.
WITH l AS (SELECT DISTINCT * FROM loans),
s AS (SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY application_date, loan_id) AS seq FROM l)
SELECT CASE WHEN seq >= 4 THEN '4+' ELSE CAST(seq AS VARCHAR) END AS seq_group,
       count(*) AS loans, count(*) FILTER (WHERE default_flag) AS defaults,
       ((20000 * count(*) FILTER (WHERE default_flag) + count(*)) // (2 * count(*))) / 100.0 AS default_rate_pct
FROM s
GROUP BY 1
ORDER BY 1
