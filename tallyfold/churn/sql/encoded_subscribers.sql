-- Cleaned subscribers as numbers, with an indicator for every category level but the first.
WITH cleaned AS (
    SELECT * REPLACE (TRY_CAST(total_charges AS DOUBLE) AS total_charges)
    FROM telco_customers
    WHERE regexp_full_match(total_charges, ' *[-+]?(\d+\.?\d*|\.\d+)([Ee][-+]?\d+)? *')
      AND isfinite(TRY_CAST(total_charges AS DOUBLE))
), categories AS (
    SELECT * EXCLUDE (senior_citizen, tenure, monthly_charges, total_charges, churn) FROM cleaned
), cells AS (
    SELECT *
    FROM categories UNPIVOT INCLUDE NULLS (own FOR category IN (COLUMNS(* EXCLUDE (customer_id))))
), levels AS (
    SELECT category, own AS level,
           list_position([
               'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines',
               'internet_service', 'online_security', 'online_backup', 'device_protection',
               'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing',
               'payment_method'
           ], category) AS place
    FROM (SELECT DISTINCT category, own FROM cells)
    QUALIFY own > min(own) OVER (PARTITION BY category)
), encoded AS (
    SELECT customer_id,
           list(if(own = level, 1, 0) ORDER BY place, level) AS indicators,
           list(category || '_' || level ORDER BY place, level) FILTER (own = level) AS active
    FROM cells JOIN levels USING (category)
    GROUP BY customer_id
)
SELECT customer_id,
       if(churn = 'Yes', 1, 0) AS churn_label,
       list_concat([senior_citizen, tenure, monthly_charges, total_charges], indicators)::DOUBLE[]
           AS features,
       coalesce(active, []) AS active_levels
FROM cleaned LEFT JOIN encoded USING (customer_id)
