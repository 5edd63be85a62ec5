-- The invoice lines that are real sales to known customers, with their revenue.
SELECT *, quantity * price AS revenue
FROM retail_lines
WHERE customer_id IS NOT NULL AND description IS NOT NULL
  AND quantity > 0 AND price > 0 AND invoice NOT LIKE 'C%'
