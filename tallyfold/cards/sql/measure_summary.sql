-- Count, mean, deviation, extremes and exact quartiles of every measure.
WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (payment_id, class_label))::DOUBLE FROM card_payments
)
SELECT column_name,
       count(figure) AS value_count,
       avg(figure) AS mean,
       stddev_samp(figure) AS std_dev,
       min(figure) AS min_value,
       quantile_cont(figure, 0.25) AS q25,
       quantile_cont(figure, 0.5) AS q50,
       quantile_cont(figure, 0.75) AS q75,
       max(figure) AS max_value
FROM measures UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
