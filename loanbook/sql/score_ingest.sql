-- Distinct score rows that satisfy the score table's declared rules; NULL scored_at set to the ingest time.
WITH s AS (SELECT DISTINCT * FROM ml_scores),
single AS (SELECT score_id FROM s GROUP BY score_id HAVING count(*) = 1)
SELECT score_id, loan_id, applicant_id, default_probability, risk_tier, model_version,
       coalesce(scored_at, TIMESTAMP '2025-01-01 00:00:00') AS scored_at
FROM s
WHERE default_probability BETWEEN 0 AND 1
  AND risk_tier IN ('Low', 'Medium', 'High', 'Very High')
  AND length(model_version) <= 20
  AND loan_id IN (SELECT loan_id FROM loans)
  AND applicant_id IN (SELECT applicant_id FROM applicants)
  AND score_id IN (SELECT score_id FROM single)
