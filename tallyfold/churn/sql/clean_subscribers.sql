-- The subscribers whose total charges are a finite decimal number.
SELECT * REPLACE (TRY_CAST(total_charges AS DOUBLE) AS total_charges)
FROM telco_customers
WHERE regexp_full_match(total_charges, ' *[-+]?(\d+\.?\d*|\.\d+)([Ee][-+]?\d+)? *')
  AND isfinite(TRY_CAST(total_charges AS DOUBLE))
