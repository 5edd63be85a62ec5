-- Retention of the earliest 18 cohorts of persons over their first 12 months.
WITH activity AS (
    SELECT customer_unique_id AS person,
           order_purchase_timestamp AS bought,
           min(bought) OVER (PARTITION BY person) AS first_bought
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
), cells AS (
    SELECT strftime(first_bought, '%Y-%m') AS cohort_month,
           date_diff('month', first_bought, bought)::INTEGER AS months_later,
           count(DISTINCT person) AS active
    FROM activity
    GROUP BY ALL
), rates AS (
    SELECT cohort_month, 'm' || months_later AS heading,
           round_even(1e4 * active / max(active) OVER (PARTITION BY cohort_month), 0) / 1e4 AS rate
    FROM cells
)
SELECT *
FROM rates PIVOT (
    max(rate) FOR heading IN (
        'm0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11'
    )
)
ORDER BY cohort_month
LIMIT 18
