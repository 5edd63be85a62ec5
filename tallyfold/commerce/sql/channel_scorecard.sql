-- Traffic, conversion, buyers and revenue per channel, over three months.
WITH traffic AS (
    SELECT acquisition_channel AS channel,
           count(DISTINCT session_id) AS visits,
           count(DISTINCT session_id) FILTER (order_placed = 1) AS converted,
           sum(cart_value) FILTER (added_to_cart = 1 AND order_placed = 0) AS abandoned
    FROM user_sessions
    WHERE session_date >= DATE '2024-02-29'
    GROUP BY channel
), sales AS (
    SELECT acquisition_channel AS channel,
           count(DISTINCT customer_id) AS accounts,
           count(DISTINCT order_id) AS deliveries,
           sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS spend
    FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp >= TIMESTAMP '2024-02-29'
    GROUP BY channel
)
SELECT coalesce(traffic.channel, sales.channel) AS acquisition_channel,
       coalesce(visits, 0) AS sessions,
       coalesce(converted, 0) AS converted_sessions,
       100 * converted / visits AS conversion_pct,
       coalesce(abandoned, 0)::DOUBLE AS abandoned_revenue,
       coalesce(accounts, 0) AS buyers,
       coalesce(deliveries, 0) AS delivered_orders,
       coalesce(spend, 0)::DOUBLE AS revenue,
       spend::DOUBLE / accounts AS revenue_per_buyer
FROM traffic FULL JOIN sales ON traffic.channel IS NOT DISTINCT FROM sales.channel
