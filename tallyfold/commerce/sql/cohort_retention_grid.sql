-- Retention of persons in long form, empty cells included.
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
), grid AS (
    SELECT cohort_month, active AS cohort_size,
           unnest((SELECT list(DISTINCT months_later) FROM cells)) AS months_later
    FROM cells
    WHERE cells.months_later = 0
)
SELECT cohort_month, months_later AS months_since_acquisition,
       round_even(1e4 * active / cohort_size, 0) / 1e4 AS retention_rate
FROM grid LEFT JOIN cells USING (cohort_month, months_later)
