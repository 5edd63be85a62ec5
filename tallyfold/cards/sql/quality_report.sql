-- Duplicate rows, negative amounts and the number of labels in the raw payments.
WITH seen AS (
    SELECT count(*) AS total_rows,
           total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_payments)) AS copies,
           count(*) FILTER (amount < 0) AS negatives,
           count(DISTINCT class_label) AS labels
    FROM card_payments
)
SELECT unnest(['duplicate_rows', 'negative_amounts', 'class_values']) AS check_name,
       unnest([copies, negatives, labels]) AS observed,
       unnest([copies = 0, negatives = 0, labels = 2]) AS passed,
       total_rows
FROM seen
