-- Conversion from product view to order per channel, over three months.
SELECT acquisition_channel,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (viewed_product = 1) AS product_views,
       round((100 * product_views / sessions)::DECIMAL(28, 9), 2)::DOUBLE AS view_rate_pct,
       count(DISTINCT session_id) FILTER (added_to_cart = 1) AS cart_adds,
       round((100 * cart_adds / nullif(product_views, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS cart_rate_pct,
       count(DISTINCT session_id) FILTER (checkout_started = 1) AS checkouts,
       round((100 * checkouts / nullif(cart_adds, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS checkout_rate_pct,
       count(DISTINCT session_id) FILTER (order_placed = 1) AS orders,
       round((100 * orders / sessions)::DECIMAL(28, 9), 2)::DOUBLE AS overall_cvr_pct,
       cart_adds - orders AS cart_abandonment_count
FROM user_sessions
WHERE session_date >= DATE '2024-02-29'
GROUP BY acquisition_channel
