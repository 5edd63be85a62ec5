-- Delivery time, punctuality and review score per seller, over every pairing of line and review.
WITH entries AS (
    SELECT seller_id, order_id, review_score,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days_taken,
           order_delivered_customer_date <= order_estimated_delivery_date AS punctual
    FROM shop_orders JOIN order_items USING (order_id) LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT seller_id,
       count(DISTINCT order_id) AS total_orders,
       round(avg(days_taken)::DECIMAL(28, 9), 1)::DOUBLE AS avg_delivery_days,
       count(*) FILTER (punctual) AS on_time_deliveries,
       round((100 * on_time_deliveries / total_orders)::DECIMAL(28, 9), 2)::DOUBLE
           AS on_time_delivery_pct,
       round(avg(review_score)::DECIMAL(28, 9), 2)::DOUBLE AS avg_review_score
FROM entries
GROUP BY seller_id
HAVING total_orders >= 10
