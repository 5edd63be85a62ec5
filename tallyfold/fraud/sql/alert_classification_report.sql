-- Per-class precision, recall and F1 of the alert score at 0.50, with averages and accuracy.
WITH reviewed AS (
    SELECT fraud_score AS score, alert_outcome = 'CONFIRMED' AS fraud
    FROM fraud_alerts
    WHERE fraud_score IS NOT NULL AND alert_outcome IN ('CONFIRMED', 'FALSE_POSITIVE')
), counts AS (
    SELECT report_row,
           (SELECT count(*) FROM reviewed WHERE fraud = side) AS support,
           (SELECT count(*) FROM reviewed WHERE (score >= 0.5) = side) AS predicted,
           (SELECT count(*) FROM reviewed WHERE fraud = side AND (score >= 0.5) = side) AS correct
    FROM (VALUES ('Legit', false), ('Fraud', true)) AS sides (report_row, side)
), classes AS (
    SELECT report_row,
           coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1_score,
           support
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'weighted avg',
       coalesce(sum(precision_score * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall_score * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1_score * support) / nullif(sum(support), 0), 0),
       sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'accuracy', coalesce(sum(correct) / nullif(sum(support), 0), 0) AS hit_rate,
       hit_rate, hit_rate, sum(support)::BIGINT
FROM counts
