-- Class counts, shares and balancing weights of the distinct payments.
WITH kept AS (
    SELECT DISTINCT * FROM card_payments
), classes AS (
    SELECT class_label, class_name, count(payment_id) AS payments
    FROM (VALUES (0, 'Legitimate'), (1, 'Fraud')) AS known (class_label, class_name)
    LEFT JOIN kept USING (class_label)
    GROUP BY ALL
)
SELECT *,
       100 * payments / (SELECT nullif(count(*), 0) FROM kept) AS share_pct,
       sum(payments) OVER () / nullif(2 * payments, 0) AS balanced_weight,
       (sum(payments) OVER () - payments) / nullif(payments, 0) AS other_class_ratio
FROM classes
