-- Each loan's latest accepted score row (latest scored_at, then largest score_id).
WITH s AS (SELECT DISTINCT * FROM ml_scores),
single AS (SELECT score_id FROM s GROUP BY score_id HAVING count(*) = 1),
a AS (
    SELECT score_id, loan_id, applicant_id, default_probability, risk_tier, model_version,
           coalesce(scored_at, TIMESTAMP '2025-01-01 00:00:00') AS scored_at
    FROM s
    WHERE default_probability BETWEEN 0 AND 1
      AND risk_tier IN ('Low', 'Medium', 'High', 'Very High')
      AND length(model_version) <= 20
      AND loan_id IN (SELECT loan_id FROM loans)
      AND applicant_id IN (SELECT applicant_id FROM applicants)
      AND score_id IN (SELECT score_id FROM single)
),
r AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) AS rn FROM a)
SELECT loan_id, score_id, applicant_id, default_probability, risk_tier, model_version, scored_at
FROM r WHERE rn = 1
