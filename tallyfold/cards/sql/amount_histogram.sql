-- Fifty-bin density histograms of the amounts of each class.
WITH kept AS (
    SELECT DISTINCT * FROM card_payments WHERE amount IS NOT NULL AND class_label IN (0, 1)
), ranges AS (
    SELECT class_label,
           count(*) AS class_rows,
           if(min(amount) = max(amount), 0.5, 0) AS padding,
           min(amount) - padding AS low,
           max(amount) + padding AS high,
           (high - low) / 50 AS width
    FROM kept
    GROUP BY class_label
), bins AS (
    SELECT *,
           low + bin_index * width AS bin_start,
           if(bin_index = 49, high, low + (bin_index + 1) * width) AS bin_end
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin_index FROM ranges)
)
SELECT bins.class_label, bin_index, bin_start, bin_end,
       count(amount) AS payments,
       count(amount) / any_value(class_rows * width) AS density
FROM bins
LEFT JOIN kept
    ON kept.class_label = bins.class_label
    AND amount >= bin_start AND (amount < bin_end OR bin_index = 49)
GROUP BY bins.class_label, bin_index, bin_start, bin_end
