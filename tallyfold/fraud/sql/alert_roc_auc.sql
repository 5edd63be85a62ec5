-- The exact ROC-AUC of the alert score, by the rank-sum formula.
WITH reviewed AS (
    SELECT fraud_score AS score, alert_outcome = 'CONFIRMED' AS fraud
    FROM fraud_alerts
    WHERE fraud_score IS NOT NULL AND alert_outcome IN ('CONFIRMED', 'FALSE_POSITIVE')
), ranked AS (
    SELECT fraud,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
    FROM reviewed
)
SELECT count(*) FILTER (fraud) AS positives,
       count(*) FILTER (NOT fraud) AS negatives,
       (avg(midrank) FILTER (fraud) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM ranked
