-- The shape of the subscriber table and the churn rates of its most telling groups.
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM telco_customers
), cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS(*)))
), subscribers AS (
    SELECT *, if(churn = 'Yes', 100, 0) AS gone FROM telco_customers
), findings AS (
    SELECT count(*)::DOUBLE AS customers,
           (SELECT count(*) FROM (DESCRIBE telco_customers))::DOUBLE AS "columns",
           (SELECT count(*) FROM cells WHERE cell IS NULL)::DOUBLE AS missing_values,
           avg(gone) AS churn_pct,
           avg(gone) FILTER (contract = 'Month-to-month') AS month_to_month_churn_pct,
           avg(gone) FILTER (contract = 'Two year') AS two_year_churn_pct,
           avg(gone) FILTER (tenure BETWEEN 1 AND 6) AS new_churn_pct,
           avg(gone) FILTER (tenure BETWEEN 25 AND 72) AS loyal_churn_pct,
           avg(gone) FILTER (internet_service = 'Fiber optic') AS fiber_churn_pct,
           avg(gone) FILTER (internet_service = 'No') AS no_internet_churn_pct
    FROM subscribers
)
SELECT * FROM findings UNPIVOT INCLUDE NULLS (finding_value FOR finding IN (COLUMNS(*)))
