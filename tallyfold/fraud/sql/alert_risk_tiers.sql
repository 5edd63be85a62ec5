-- Confirmed fraud in five exact quantile tiers of the alert score.
WITH reviewed AS (
    SELECT fraud_score AS score, alert_outcome = 'CONFIRMED' AS fraud
    FROM fraud_alerts
    WHERE fraud_score IS NOT NULL AND alert_outcome IN ('CONFIRMED', 'FALSE_POSITIVE')
), placed AS (
    SELECT score,
           coalesce(lead(score) OVER (ORDER BY score), score) AS next_score,
           row_number() OVER (ORDER BY score) - 1 AS place
    FROM reviewed
), cuts AS (
    SELECT cut * ((SELECT count(*) FROM reviewed) - 1) AS fifths FROM range(1, 5) AS cuts (cut)
), edges AS (
    SELECT score + (next_score - score) * (fifths % 5) / 5 AS edge
    FROM cuts JOIN placed ON place = fifths // 5
), tiered AS (
    SELECT *, 1 + (SELECT count(*) FROM edges WHERE edge < score) AS tier FROM reviewed
), tiers (tier_order, risk_tier) AS (
    VALUES (1, 'Low'), (2, 'Low-Mid'), (3, 'Mid'), (4, 'Mid-High'), (5, 'High')
)
SELECT tier_order, risk_tier,
       count(score) AS alerts,
       count(*) FILTER (fraud) AS confirmed,
       100 * confirmed / nullif(alerts, 0) AS confirmed_rate_pct,
       min(score) AS min_score,
       max(score) AS max_score
FROM tiers LEFT JOIN tiered ON tier = tier_order
GROUP BY tier_order, risk_tier
