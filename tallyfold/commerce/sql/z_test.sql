-- The two-proportion z-test of variant B against control A.
WITH arms AS (
    SELECT test_variant, count(DISTINCT user_id) AS users, count(DISTINCT order_id) AS hits
    FROM ab_test_assignments
    LEFT JOIN shop_orders ON customer_id = user_id AND order_status = 'delivered'
    WHERE test_name = 'discount_strategy_q1_2024' AND test_variant IN ('A', 'B')
    GROUP BY test_variant
), figures AS (
    SELECT sum(hits / users) FILTER (test_variant = 'A') AS control,
           sum(hits / users) FILTER (test_variant = 'B') AS treated,
           if(count(*) = 2, sum(hits) / sum(users), NULL) AS pooled,
           nullif(greatest(pooled * (1 - pooled) * sum(1 / users), 0), 0) AS spread,
           (treated - control) / sqrt(spread) AS z
    FROM arms
)
SELECT round((100 * control)::DECIMAL(28, 9), 4)::DOUBLE AS conversion_rate_a_pct,
       round((100 * treated)::DECIMAL(28, 9), 4)::DOUBLE AS conversion_rate_b_pct,
       round((100 * (treated - control))::DECIMAL(28, 9), 4)::DOUBLE AS absolute_lift_pct,
       round(pooled::DECIMAL(28, 12), 6)::DOUBLE AS pooled_p,
       round(z, 4) AS z_score,
       if(abs(z) >= 1.96, 'Statistically Significant (p < 0.05)', 'Not Significant — Do Not Ship')
           AS significance
FROM figures
