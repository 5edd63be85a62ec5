-- The number of rows in each report of the commerce run.
WITH delivered AS (
    SELECT *, date_trunc('month', order_purchase_timestamp) AS bought_in
    FROM shop_orders
    WHERE order_status = 'delivered'
), sold AS (
    SELECT * FROM delivered JOIN order_items USING (order_id)
)
SELECT unnest(['funnel_by_channel', 'cart_abandonment']) AS report_name,
       count(DISTINCT [acquisition_channel]) AS row_count
FROM user_sessions
WHERE session_date >= DATE '2024-02-29'
UNION ALL
SELECT 'cohort_retention_long', count(*)
FROM (SELECT DISTINCT bought_in, min(bought_in) OVER (PARTITION BY customer_id) FROM delivered)
UNION ALL
SELECT 'repeat_rate_by_channel', count(DISTINCT [acquisition_channel])
FROM sold JOIN shop_customers USING (customer_id)
UNION ALL
SELECT unnest(['ab_srm_check', 'ab_variant_metrics']), count(DISTINCT [test_variant])
FROM ab_test_assignments
WHERE test_name = 'discount_strategy_q1_2024'
UNION ALL
SELECT 'ab_z_test', 1
UNION ALL
SELECT 'weekly_revenue', count(DISTINCT date_trunc('week', order_purchase_timestamp))
FROM sold
WHERE order_purchase_timestamp >= TIMESTAMP '2023-11-30'
UNION ALL
SELECT 'seller_delivery', count(*)
FROM (
    SELECT seller_id
    FROM sold
    WHERE order_delivered_customer_date IS NOT NULL
    GROUP BY seller_id
    HAVING count(DISTINCT order_id) >= 10
)
