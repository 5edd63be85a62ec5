-- Conversion, revenue and uplift per variant within 14 days of assignment.
WITH sales AS (
    SELECT customer_id, order_id, order_purchase_timestamp AS bought, price + freight_value AS worth
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
), variants AS (
    SELECT test_variant,
           count(DISTINCT user_id) AS users,
           count(DISTINCT order_id) AS conversions,
           100 * conversions / users AS rate,
           avg(worth) AS line_value,
           sum(worth) AS revenue
    FROM ab_test_assignments
    LEFT JOIN sales
        ON customer_id = user_id AND bought BETWEEN assigned_at AND assigned_at + INTERVAL 14 DAY
    WHERE test_name = 'discount_strategy_q1_2024'
    GROUP BY test_variant
), control AS (
    SELECT nullif(rate, 0) AS base FROM variants ORDER BY test_variant NULLS LAST LIMIT 1
)
SELECT test_variant, users, conversions,
       round(rate::DECIMAL(28, 9), 4)::DOUBLE AS conversion_rate_pct,
       round(line_value::DECIMAL(28, 9), 2)::DOUBLE AS avg_order_value,
       revenue::DOUBLE AS total_revenue,
       round((100 * rate / (SELECT base FROM control) - 100)::DECIMAL(28, 9), 2)::DOUBLE
           AS relative_uplift_pct
FROM variants
