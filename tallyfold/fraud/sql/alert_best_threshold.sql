-- The alert threshold with the best F1 beside the default of 0.50.
WITH reviewed AS (
    SELECT fraud_score AS score, alert_outcome = 'CONFIRMED' AS fraud
    FROM fraud_alerts
    WHERE fraud_score IS NOT NULL AND alert_outcome IN ('CONFIRMED', 'FALSE_POSITIVE')
), counts AS (
    SELECT step / 100 AS threshold,
           (SELECT count(*) FROM reviewed WHERE fraud AND score >= step / 100) AS tp,
           (SELECT count(*) FROM reviewed WHERE NOT fraud AND score >= step / 100) AS fp,
           (SELECT count(*) FROM reviewed WHERE fraud AND score < step / 100) AS fn
    FROM range(10, 90) AS steps (step)
), sweep AS (
    SELECT threshold, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM counts
), settings AS (
    SELECT 'default' AS setting, * FROM sweep WHERE threshold = 0.5
    UNION ALL
    (SELECT 'optimal', * FROM sweep ORDER BY f1_score DESC, threshold LIMIT 1)
)
SELECT *,
       recall_score - (SELECT recall_score FROM sweep WHERE threshold = 0.5) AS recall_change,
       false_positives - (SELECT false_positives FROM sweep WHERE threshold = 0.5) AS fp_change
FROM settings
