-- Accepted score rows, each score_id once (replays are exact copies).
WITH s AS (SELECT DISTINCT * FROM ml_scores)
SELECT score_id, loan_id, applicant_id, default_probability, risk_tier, model_version,
       coalesce(scored_at, TIMESTAMP '2025-01-01 00:00:00') AS scored_at
FROM s
WHERE default_probability BETWEEN 0 AND 1
  AND risk_tier IN ('Low', 'Medium', 'High', 'Very High')
  AND length(model_version) <= 20
  AND loan_id IN (SELECT loan_id FROM loans)
  AND applicant_id IN (SELECT applicant_id FROM applicants)
