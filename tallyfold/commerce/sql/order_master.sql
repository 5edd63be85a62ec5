-- One row per delivered order, with its customer, line totals and punctuality.
WITH totals AS (
    SELECT order_id,
           sum(coalesce(price, 0))::DOUBLE AS total_revenue,
           sum(coalesce(freight_value, 0))::DOUBLE AS total_freight,
           count(*) AS item_count,
           sum(coalesce(price, 0) + coalesce(freight_value, 0))::DOUBLE AS order_value
    FROM order_items
    GROUP BY order_id
)
SELECT * EXCLUDE (order_status),
       if(order_delivered_customer_date <= order_estimated_delivery_date, 1, 0) AS delivered_on_time
FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN totals USING (order_id)
WHERE order_status = 'delivered'
