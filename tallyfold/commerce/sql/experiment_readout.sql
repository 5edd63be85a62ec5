-- Split check, 14-day user conversion and significance of every variant of every experiment.
WITH enrolled AS (
    SELECT *
    FROM ab_test_assignments
    WHERE test_name IS NOT NULL AND assigned_at IS NOT NULL AND test_variant IN ('A', 'B', 'C')
    QUALIFY row_number()
        OVER (PARTITION BY test_name, user_id ORDER BY assigned_at, test_variant) = 1
), arms AS (
    SELECT test_name, test_variant,
           count(DISTINCT user_id) AS users,
           count(DISTINCT customer_id) AS converted_users,
           converted_users / users AS conversion_rate
    FROM enrolled
    LEFT JOIN shop_orders
        ON customer_id = user_id AND order_status = 'delivered'
        AND order_purchase_timestamp BETWEEN assigned_at AND assigned_at + INTERVAL 14 DAY
    GROUP BY test_name, test_variant
), splits AS (
    SELECT test_name,
           20 * greatest(max(users) * count(*) - sum(users), sum(users) - min(users) * count(*))
               <= sum(users) * count(*) AS split_ok
    FROM arms
    GROUP BY test_name
), compared AS (
    SELECT arm.test_name, arm.test_variant,
           (arm.converted_users + control.converted_users) / (arm.users + control.users) AS pooled,
           (arm.conversion_rate - control.conversion_rate)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / arm.users + 1 / control.users)), 0)
               AS z_score
    FROM arms AS arm JOIN arms AS control USING (test_name)
    WHERE control.test_variant = 'A' AND arm.test_variant <> 'A'
)
SELECT arms.*, split_ok, z_score, split_ok AND coalesce(abs(z_score) >= 1.96, false) AS significant
FROM arms JOIN splits USING (test_name) LEFT JOIN compared USING (test_name, test_variant)
