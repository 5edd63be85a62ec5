-- Persons who place a second order, ever and within 30 days, by the channel of their first.
WITH persons AS (
    SELECT acquisition_channel,
           order_purchase_timestamp AS first_at,
           lead(order_purchase_timestamp) OVER history AS second_at
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
    QUALIFY row_number() OVER history = 1
)
SELECT acquisition_channel,
       count(*) AS buyers,
       count(second_at) AS repeat_buyers,
       count(*) FILTER (second_at <= first_at + INTERVAL 720 HOUR) AS repeat_30d_buyers,
       100 * repeat_buyers / buyers AS repeat_rate_pct,
       100 * repeat_30d_buyers / buyers AS retention_30d_pct
FROM persons
GROUP BY acquisition_channel
