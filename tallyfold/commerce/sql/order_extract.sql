-- The order-level rows that the dashboard reads.
WITH totals AS (
    SELECT order_id,
           count(*) AS item_count,
           sum(coalesce(price, 0) + coalesce(freight_value, 0))::DOUBLE AS order_value
    FROM order_items
    GROUP BY order_id
)
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       order_value, item_count,
       if(order_delivered_customer_date <= order_estimated_delivery_date, 1, 0)
           AS delivered_on_time,
       nullif(customer_state, '') AS customer_state
FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN totals USING (order_id)
WHERE order_status = 'delivered'
