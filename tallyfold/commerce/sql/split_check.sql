-- Distinct users per variant of one experiment, with a warning for a sample ratio mismatch.
WITH members AS (
    SELECT DISTINCT test_variant, user_id
    FROM ab_test_assignments
    WHERE test_name = 'discount_strategy_q1_2024'
), shares AS (
    SELECT test_variant,
           count(*) AS users_assigned,
           100 * count(*) / (SELECT count(*) FROM members) AS pct_of_total
    FROM members
    GROUP BY test_variant
)
SELECT *,
       if(pct_of_total BETWEEN 45 AND 55, 'Split OK', 'WARNING — Sample Ratio Mismatch')
           AS split_check
FROM shares
