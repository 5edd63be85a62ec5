-- Weekly orders, customers, revenue and growth over six months.
WITH weeks AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week_start,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(price + freight_value)::DOUBLE AS gross_revenue,
           round(avg(price + freight_value)::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp >= TIMESTAMP '2023-11-30'
    GROUP BY week_start
)
SELECT *,
       round((100 * gross_revenue / nullif(lag(gross_revenue) OVER (ORDER BY week_start), 0) - 100)
           ::DECIMAL(28, 9), 2)::DOUBLE AS wow_revenue_growth_pct
FROM weeks
