-- Values outside the declared numeric ranges; NULL passes.
SELECT 'applicants' AS tbl, 'age' AS column_name, count(*) FILTER (WHERE age < 18 OR age > 75) AS violations FROM applicants
UNION ALL SELECT 'applicants', 'years_employed', count(*) FILTER (WHERE years_employed < 0) FROM applicants
UNION ALL SELECT 'credit_bureau', 'credit_score', count(*) FILTER (WHERE credit_score < 300 OR credit_score > 900) FROM credit_bureau
