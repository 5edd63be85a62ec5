-- Seller performance in which each order counts once.
WITH sales AS (
    SELECT seller_id, order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS worth
    FROM order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
), ratings AS (
    SELECT order_id, avg(review_score) AS rating FROM order_reviews GROUP BY order_id
)
SELECT seller_id,
       count(*) AS total_orders,
       sum(worth)::DOUBLE AS revenue,
       avg(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)
           AS avg_delivery_days,
       avg(if(order_delivered_customer_date <= order_estimated_delivery_date, 100, 0))
           AS on_time_pct,
       avg(rating) AS avg_review_score
FROM shop_orders JOIN sales USING (order_id) LEFT JOIN ratings USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY seller_id
HAVING total_orders >= 10
