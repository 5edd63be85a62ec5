-- Accounts' chargeback rates over three months against the mean of all accounts.
WITH accounts AS (
    SELECT account_id,
           count(*) AS entries,
           sum(amount) AS volume,
           count(chargeback_id) AS disputes,
           100 * disputes / entries AS rate,
           sum(chargeback_amount) AS charged,
           coalesce(sum(chargeback_amount) FILTER (chargebacks.is_recovered = 1), 0) AS recovered
    FROM account_transactions LEFT JOIN chargebacks USING (transaction_id)
    WHERE transaction_time >= TIMESTAMP '2024-02-29'
    GROUP BY account_id
)
SELECT account_id,
       entries AS total_transactions,
       volume::DOUBLE AS total_volume,
       disputes AS total_chargebacks,
       round(rate::DECIMAL(28, 9), 2)::DOUBLE AS chargeback_rate_pct,
       round((100 * recovered / nullif(charged, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS recovery_rate_pct,
       CASE WHEN round(rate / (SELECT avg(rate) FROM accounts), 9) > 2 THEN 'HIGH ANOMALY'
            WHEN round(rate / (SELECT avg(rate) FROM accounts), 9) > 1.5 THEN 'MODERATE'
            ELSE 'Normal' END AS anomaly_flag
FROM accounts
WHERE disputes > 0
