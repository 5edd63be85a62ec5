-- The formatted detection KPIs of the alert score at the threshold with the best F1.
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
), ranked AS (
    SELECT fraud,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS midrank
    FROM reviewed
), area AS (
    SELECT count(*) FILTER (fraud) AS positives,
           count(*) FILTER (NOT fraud) AS negatives,
           sum(midrank) FILTER (fraud) - positives * (positives + 1) / 2 AS wins
    FROM ranked
), best AS (
    SELECT tp, fp, fn,
           coalesce(round_even(1e4 * tp / nullif(tp + fn, 0), 0), 0) / 1e2 AS caught,
           coalesce(round_even(1e4 * tp / nullif(tp + fp, 0), 0), 0) / 1e2 AS precise,
           coalesce(round_even(1e6 * fp / (SELECT nullif(negatives, 0) FROM area), 0), 0) / 1e4
               AS noise,
           coalesce(round_even(2e4 * tp / nullif(2 * tp + fp + fn, 0), 0), 0) / 1e4 AS f1,
           (SELECT round_even(1e4 * wins / nullif(positives * negatives, 0), 0) / 1e4 FROM area)
               AS auc
    FROM counts
    ORDER BY coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) DESC, threshold
    LIMIT 1
)
SELECT unnest([
           'Fraud Detection Rate (Recall)', 'Precision', 'False Positive Rate', 'F1 Score',
           'ROC-AUC', 'True Positives (Caught Fraud)', 'False Positives (Noise)',
           'Missed Fraud (FN)'
       ]) AS kpi,
       unnest([
           printf('%.2f%%', caught), printf('%.2f%%', precise), printf('%.4f%%', noise),
           printf('%.4f', f1), printf('%.4f', auc),
           printf('%,d', tp), printf('%,d', fp), printf('%,d', fn)
       ]) AS kpi_value
FROM best
