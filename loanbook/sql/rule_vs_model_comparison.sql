-- External model probabilities against the scorecard (latest pull), per model version.
WITH l AS (
    SELECT DISTINCT * FROM loans
    WHERE (loan_status IS NULL OR loan_status <> 'Denied') AND loan_amount IS NOT NULL
),
b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY bureau_pull_date DESC, bureau_id DESC) AS rn
        FROM credit_bureau WHERE applicant_id IS NOT NULL
    ) WHERE rn = 1
),
rule AS (
    SELECT l.loan_id, least(greatest(5
           + CASE WHEN b.credit_score < 500 THEN 35 WHEN b.credit_score < 600 THEN 20
                  WHEN b.credit_score < 700 THEN 8 ELSE 0 END
           + coalesce(b.missed_payments_count * 6, 0)
           + CASE WHEN a.annual_income IS NULL OR b.total_existing_debt IS NULL THEN 0
                  WHEN b.total_existing_debt > greatest(a.annual_income, 1) * 0.5 THEN 12
                  WHEN b.total_existing_debt > greatest(a.annual_income, 1) * 0.3 THEN 5 ELSE 0 END
           + CASE WHEN l.loan_amount > a.annual_income * 0.8 THEN 8 ELSE 0 END
           + CASE WHEN l.tenure_months >= 120 THEN 5 WHEN l.tenure_months >= 60 THEN 2 ELSE 0 END, 1), 95) * 100 AS r
    FROM l JOIN applicants a ON l.applicant_id = a.applicant_id JOIN b ON l.applicant_id = b.applicant_id
),
m AS (
    SELECT loan_id, model_version, CAST(default_probability * 10000 AS BIGINT) AS p
    FROM (SELECT DISTINCT * FROM ml_scores) WHERE default_probability BETWEEN 0 AND 1
),
j AS (SELECT m.model_version, m.p, rule.r FROM m JOIN rule ON m.loan_id = rule.loan_id),
g AS (
    SELECT model_version, count(*) AS pairs, sum(r) AS sr, sum(p) AS sp, sum(abs(p - r)) AS sd,
           count(*) FILTER (WHERE p > r) AS model_higher
    FROM j GROUP BY 1
)
SELECT model_version, pairs,
       ((2 * sr + pairs) // (2 * pairs)) / 10000.0 AS avg_rule,
       ((2 * sp + pairs) // (2 * pairs)) / 10000.0 AS avg_model,
       ((2 * sd + pairs) // (2 * pairs)) / 10000.0 AS mean_abs_diff,
       model_higher
FROM g
