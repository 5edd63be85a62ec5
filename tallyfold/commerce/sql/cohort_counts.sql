-- Distinct persons who buy in each month since their first purchase.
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
)
SELECT cohort_month, months_later AS months_since_acquisition, active AS customers FROM cells
