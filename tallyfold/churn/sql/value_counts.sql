-- The frequency of every value of the churn label and the category columns.
WITH cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (customer_id, senior_citizen, tenure, monthly_charges, total_charges)
        FROM telco_customers
    ) ON COLUMNS(*) INTO NAME column_name VALUE column_value
)
SELECT column_name, column_value,
       count(*) AS customers,
       100 * count(*) / (SELECT count(*) FROM telco_customers) AS share_pct,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INTEGER
           AS frequency_rank
FROM cells
GROUP BY column_name, column_value
