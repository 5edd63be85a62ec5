-- Each account's fraud rate this week against the mean of its four preceding active weeks.
WITH weeks AS (
    SELECT account_id,
           CAST(date_trunc('week', transaction_time) AS DATE) AS monday,
           100 * count(*) FILTER (is_fraud = 1) / count(*) AS rate
    FROM account_transactions
    WHERE transaction_time >= TIMESTAMP '2024-04-26'
    GROUP BY ALL
), accounts AS (
    SELECT account_id,
           max(rate) FILTER (monday = DATE '2024-05-27') AS latest,
           list_avg((list(rate ORDER BY monday DESC) FILTER (monday < DATE '2024-05-27'))[1:4])
               AS baseline
    FROM weeks
    GROUP BY account_id
)
SELECT account_id,
       DATE '2024-05-27' AS week_start,
       round(latest::DECIMAL(28, 9), 2)::DOUBLE AS current_fraud_rate,
       round(baseline::DECIMAL(28, 9), 2)::DOUBLE AS rolling_avg_fraud_rate,
       round((latest - baseline)::DECIMAL(28, 9), 2)::DOUBLE AS drift,
       CASE WHEN round(abs(latest - baseline), 9) > 1.5 THEN 'ALERT - Threshold Drift'
            WHEN round(abs(latest - baseline), 9) > 0.8 THEN 'WATCH'
            ELSE 'Normal' END AS drift_status
FROM accounts
WHERE latest IS NOT NULL
