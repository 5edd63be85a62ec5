-- The share of accounts with a second order, and their lifetime value, per channel.
WITH accounts AS (
    SELECT customer_id, count(DISTINCT order_id) > 1 AS repeats, sum(price + freight_value) AS spend
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY customer_id
)
SELECT acquisition_channel,
       count(*) AS total_customers,
       count(*) FILTER (repeats) AS repeat_customers,
       round((100 * repeat_customers / total_customers)::DECIMAL(28, 9), 2)::DOUBLE
           AS repeat_purchase_rate_pct,
       round(avg(spend)::DECIMAL(28, 9), 2)::DOUBLE AS avg_customer_ltv,
       round((avg(spend) FILTER (repeats))::DECIMAL(28, 9), 2)::DOUBLE AS repeat_customer_ltv
FROM accounts JOIN shop_customers USING (customer_id)
GROUP BY acquisition_channel
