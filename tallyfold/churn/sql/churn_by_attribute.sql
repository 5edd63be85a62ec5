-- Customers and churn for every level of every subscriber attribute.
WITH attributes AS (
    SELECT COLUMNS(* EXCLUDE (customer_id, tenure, monthly_charges, total_charges))::VARCHAR
    FROM telco_customers
), cells AS (
    UNPIVOT attributes ON COLUMNS(* EXCLUDE (churn)) INTO NAME attribute_name VALUE attribute_value
)
SELECT attribute_name, attribute_value,
       count(*) AS customers,
       count(*) FILTER (churn = 'Yes') AS churned,
       100 * churned / customers AS churn_rate_pct
FROM cells
GROUP BY attribute_name, attribute_value
