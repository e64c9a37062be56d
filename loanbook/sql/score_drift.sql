-- Population stability index of risk tiers per model and quarter against the model's first calendar year.
WITH s AS (
    SELECT DISTINCT * FROM ml_scores
    WHERE scored_at IS NOT NULL AND risk_tier IN ('Low', 'Medium', 'High', 'Very High')
),
first_year AS (SELECT model_version, min(year(scored_at)) AS y FROM s GROUP BY model_version),
base AS (SELECT s.* FROM s JOIN first_year f ON s.model_version = f.model_version AND year(s.scored_at) = f.y),
tiers AS (SELECT unnest(['Low', 'Medium', 'High', 'Very High']) AS tier),
q AS (
    SELECT model_version, CAST(date_trunc('quarter', scored_at) AS DATE) AS quarter, count(*) AS scores
    FROM s GROUP BY ALL
),
shares AS (
    SELECT q.*,
           greatest(0.0001, (SELECT count(*) FROM s WHERE s.model_version = q.model_version AND s.risk_tier = tier
               AND CAST(date_trunc('quarter', s.scored_at) AS DATE) = q.quarter)::DOUBLE / q.scores) AS share,
           greatest(0.0001, (SELECT count(*) FILTER (WHERE b.risk_tier = tier)::DOUBLE / count(*) FROM base b
               WHERE b.model_version = q.model_version)) AS base_share
    FROM q CROSS JOIN tiers
)
SELECT model_version, quarter, scores, sum((share - base_share) * ln(share / base_share)) AS psi
FROM shares GROUP BY ALL
