-- Last month's false-positive alerts by transaction type and amount range.
SELECT transaction_type,
       CASE WHEN amount < 50 THEN 'Under $50'
            WHEN amount < 200 THEN '$50-$200'
            WHEN amount < 1000 THEN '$200-$1K'
            ELSE 'Over $1K' END AS amount_bucket,
       count(*) AS false_positive_count,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_total_fp,
       avg(fraud_score) AS avg_fraud_score,
       avg(amount) AS avg_txn_amount
FROM fraud_alerts
WHERE alert_outcome = 'FALSE_POSITIVE' AND alert_date >= TIMESTAMP '2024-04-30'
GROUP BY ALL
