-- Mean model probability against observed default rate, by model version and risk tier.
WITH s AS (SELECT DISTINCT * FROM ml_scores WHERE default_probability BETWEEN 0 AND 1),
l AS (SELECT DISTINCT * FROM loans),
j AS (SELECT s.model_version, s.risk_tier, s.default_probability, l.default_flag FROM s JOIN l ON s.loan_id = l.loan_id),
g AS (
    SELECT model_version, risk_tier, count(*) AS scores,
           CAST(sum(default_probability) * 10000 AS HUGEINT) AS p,
           count(*) FILTER (WHERE default_flag) AS d
    FROM j GROUP BY 1, 2
),
u AS (
    SELECT *, (2 * p + scores) // (2 * scores) AS avg_u, (20000 * d + scores) // (2 * scores) AS obs_h FROM g
)
SELECT model_version, risk_tier, scores, avg_u / 10000.0 AS avg_probability, obs_h / 100.0 AS observed_default_pct,
       (obs_h - avg_u) / 100.0 AS gap_pct
FROM u
