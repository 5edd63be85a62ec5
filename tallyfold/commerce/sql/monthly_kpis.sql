-- Monthly orders, revenue, buyers, punctuality and growth.
WITH totals AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS worth
    FROM order_items
    GROUP BY order_id
), months AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
           count(*) AS orders,
           coalesce(sum(worth), 0)::DOUBLE AS revenue,
           avg(worth) AS avg_order_value,
           count(DISTINCT customer_unique_id) AS unique_customers,
           avg(if(order_delivered_customer_date <= order_estimated_delivery_date, 1, 0))
               AS on_time_rate
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN totals USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY order_month
)
SELECT *,
       round((100 * revenue / nullif(lag(revenue) OVER (ORDER BY order_month), 0) - 100)
           ::DECIMAL(28, 9), 2)::DOUBLE AS revenue_growth_pct
FROM months
