-- Revenue lost in abandoned carts per channel and stage, over three months.
WITH carts AS (
    SELECT acquisition_channel, cart_value,
           added_to_cart = 1 AND order_placed = 0 AS abandoned,
           added_to_cart = 1 AND checkout_started = 0 AS left_early,
           checkout_started = 1 AND order_placed = 0 AS left_late
    FROM user_sessions
    WHERE session_date >= DATE '2024-02-29'
)
SELECT acquisition_channel,
       sum(if(abandoned, cart_value, 0))::DOUBLE AS total_abandoned_revenue,
       count(*) FILTER (abandoned) AS abandoned_sessions,
       round((total_abandoned_revenue / nullif(abandoned_sessions, 0))::DECIMAL(28, 9), 2)::DOUBLE
           AS avg_abandoned_cart_value,
       sum(if(left_early, cart_value, 0))::DOUBLE AS lost_pre_checkout,
       sum(if(left_late, cart_value, 0))::DOUBLE AS lost_at_checkout,
       round(0.15 * sum(if(abandoned, cart_value, 0)), 2)::DOUBLE AS recoverable_margin_est
FROM carts
GROUP BY acquisition_channel
