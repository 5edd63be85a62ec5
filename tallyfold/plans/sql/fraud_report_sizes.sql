-- The number of rows in each report of the fraud monitoring run.
SELECT 'fraud_daily_kpis' AS report_name, count(DISTINCT transaction_time::DATE) AS row_count
FROM account_transactions
WHERE transaction_time >= TIMESTAMP '2024-05-01'
UNION ALL
SELECT 'fraud_threshold_drift', count(DISTINCT [account_id])
FROM account_transactions
WHERE transaction_time::DATE BETWEEN DATE '2024-05-27' AND DATE '2024-06-02'
UNION ALL
SELECT 'fraud_false_positive_mix',
       count(DISTINCT (transaction_type, list_filter([50, 200, 1000], lambda top: amount < top)))
FROM fraud_alerts
WHERE alert_outcome = 'FALSE_POSITIVE' AND alert_date >= TIMESTAMP '2024-04-30'
UNION ALL
SELECT 'fraud_sla_compliance', count(DISTINCT [priority_tier])
FROM fraud_alerts
WHERE case_id IS NOT NULL AND resolved_at IS NOT NULL AND opened_at >= TIMESTAMP '2024-04-30'
UNION ALL
SELECT 'fraud_chargeback_anomaly', count(DISTINCT [account_id])
FROM account_transactions JOIN chargebacks USING (transaction_id)
WHERE transaction_time >= TIMESTAMP '2024-02-29'
