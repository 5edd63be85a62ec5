-- Accounts with an anomalous share of disputed transactions, each transaction counting once.
WITH used AS (
    SELECT account_id, transaction_id, bool_or(is_fraud = 1) AS fraud
    FROM account_transactions
    WHERE account_id IS NOT NULL AND transaction_time >= TIMESTAMP '2024-02-29'
    GROUP BY ALL
), accounts AS (
    SELECT account_id,
           count(DISTINCT transaction_id) AS total_transactions,
           count(DISTINCT transaction_id) FILTER (fraud) AS fraud_transactions,
           count(DISTINCT transaction_id) FILTER (chargeback_id IS NOT NULL)
               AS disputed_transactions,
           100 * disputed_transactions / total_transactions AS dispute_rate_pct,
           count(DISTINCT alert_id) AS alerts,
           count(DISTINCT alert_id) FILTER (alert_outcome = 'FALSE_POSITIVE') AS false_positives,
           count(DISTINCT alert_id) FILTER (case_id IS NOT NULL AND resolved_at IS NULL)
               AS open_cases
    FROM used
    LEFT JOIN chargebacks USING (transaction_id)
    LEFT JOIN fraud_alerts USING (transaction_id)
    GROUP BY account_id
), compared AS (
    SELECT *, round(dispute_rate_pct / nullif(avg(dispute_rate_pct) OVER (), 0), 9) AS multiple
    FROM accounts
)
SELECT * EXCLUDE (multiple), if(multiple > 2, 'HIGH ANOMALY', 'MODERATE') AS anomaly_flag
FROM compared
WHERE multiple > 1.5
