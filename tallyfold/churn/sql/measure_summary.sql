-- Count, mean, deviation, extremes and exact quartiles of the subscribers' numbers.
WITH measures AS (
    SELECT senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure, monthly_charges,
           CASE WHEN regexp_full_match(total_charges, ' *[-+]?(\d+\.?\d*|\.\d+)([Ee][-+]?\d+)? *')
                 AND isfinite(TRY_CAST(total_charges AS DOUBLE))
                THEN TRY_CAST(total_charges AS DOUBLE) END AS total_charges
    FROM telco_customers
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
