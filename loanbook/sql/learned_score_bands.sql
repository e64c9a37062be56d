-- The fit at a score is the least, over all lower starts, of the highest mean over all higher ends.
WITH pulls AS (
    SELECT applicant_id, arg_max(struct_pack(s := credit_score), (bureau_pull_date, bureau_id)).s AS credit_score
    FROM credit_bureau GROUP BY applicant_id
),
scores AS (
    SELECT greatest(least(credit_score, 900), 300) AS score, count(*) AS n, count(*) FILTER (default_flag) AS d
    FROM (SELECT DISTINCT * FROM loans WHERE loan_status IS DISTINCT FROM 'Denied') JOIN pulls USING (applicant_id)
    WHERE credit_score IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT *, sum(n) OVER w AS upto_n, sum(d) OVER w AS upto_d FROM scores WINDOW w AS (ORDER BY score)
),
means AS (
    SELECT a.score AS start, b.score AS stop, (b.upto_d - a.upto_d + a.d) / (b.upto_n - a.upto_n + a.n) AS mean
    FROM sums a JOIN sums b ON a.score <= b.score
),
highest AS (
    SELECT start, stop, max(mean) OVER (PARTITION BY start ORDER BY stop DESC) AS best FROM means
),
fitted AS (
    SELECT stop AS score, round(min(best), 12) AS rate FROM highest GROUP BY stop
)
SELECT CAST(min(score) AS INTEGER) AS min_score, CAST(max(score) AS INTEGER) AS max_score,
       CAST(sum(n) AS BIGINT) AS loans, CAST(sum(d) AS BIGINT) AS defaults, sum(d) / sum(n) AS default_rate
FROM fitted JOIN scores USING (score) GROUP BY rate
