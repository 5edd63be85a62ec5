-- Each column of the subscriber table with its type and its null and blank values.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM telco_customers
), kinds AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM telco_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE kind
), cells AS (
    SELECT *, true AS present
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END
           AS data_type,
       count(present) AS row_count,
       count(present) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       null_count > 0 AS has_missing
FROM kinds LEFT JOIN cells USING (column_name)
GROUP BY column_name, kind
