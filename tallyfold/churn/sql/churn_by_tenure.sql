-- Customers and churn in four bands of tenure.
WITH bands (bucket_order, tenure_bucket, first_month, last_month) AS (
    VALUES (1, '0-6 months', 1, 6), (2, '6-12 months', 7, 12),
           (3, '1-2 years', 13, 24), (4, '2+ years', 25, 72)
)
SELECT bucket_order, tenure_bucket,
       count(customer_id) AS customers,
       count(*) FILTER (churn = 'Yes') AS churned,
       100 * churned / nullif(customers, 0) AS churn_rate_pct
FROM bands LEFT JOIN telco_customers ON tenure BETWEEN first_month AND last_month
GROUP BY bucket_order, tenure_bucket
