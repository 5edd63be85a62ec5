-- The exact distinct buyers per week, per month and overall, which the daily sketches estimate.
WITH memberships AS (
    SELECT customer_unique_id,
           order_purchase_timestamp AS bought,
           unnest(['week', 'month', 'all']) AS period_type,
           unnest([date_trunc('week', bought), date_trunc('month', bought), min(bought) OVER ()])
               ::DATE AS period_start
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT period_type, period_start,
       count(*) AS orders,
       count(DISTINCT customer_unique_id) AS unique_customers
FROM memberships
GROUP BY period_type, period_start
