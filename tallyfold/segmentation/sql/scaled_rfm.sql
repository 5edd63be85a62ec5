-- Every customer's measures as standardised logarithms.
WITH sales AS (
    SELECT *
    FROM retail_lines
    WHERE customer_id IS NOT NULL AND description IS NOT NULL
      AND quantity > 0 AND price > 0 AND invoice NOT LIKE 'C%'
), customers AS (
    SELECT customer_id,
           max(invoice_date) AS last_purchase,
           date_sub('day', last_purchase, (SELECT max(invoice_date) FROM sales))::INTEGER + 1
               AS recency,
           count(DISTINCT invoice) AS frequency,
           sum(quantity * price) AS monetary
    FROM sales
    GROUP BY customer_id
), logs AS (
    SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m
    FROM customers
)
SELECT customer_id,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS recency_z,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS frequency_z,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS monetary_z
FROM logs
