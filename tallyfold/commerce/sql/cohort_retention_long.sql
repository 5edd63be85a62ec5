-- Monthly retention of customer accounts by the month of their first delivered order.
WITH activity AS (
    SELECT customer_id,
           CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS active_in,
           min(active_in) OVER (PARTITION BY customer_id) AS cohort
    FROM shop_orders
    WHERE order_status = 'delivered'
), cells AS (
    SELECT cohort, active_in, count(DISTINCT customer_id) AS active FROM activity GROUP BY ALL
)
SELECT cohort AS cohort_month,
       max(active) OVER (PARTITION BY cohort) AS cohort_customers,
       date_diff('month', cohort, active_in)::INTEGER AS months_since_acquisition,
       active AS active_customers,
       round((100 * active / cohort_customers)::DECIMAL(28, 9), 2)::DOUBLE AS retention_rate_pct
FROM cells
