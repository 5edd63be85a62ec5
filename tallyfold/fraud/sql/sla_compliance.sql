-- Last month's case resolution times against the target of each priority.
WITH targets (priority_tier, target) AS (
    VALUES ('P1', 4), ('P2', 24), ('P3', 72)
), cases AS (
    SELECT priority_tier, target, date_diff('hour', opened_at, resolved_at) AS taken
    FROM fraud_alerts LEFT JOIN targets USING (priority_tier)
    WHERE case_id IS NOT NULL AND resolved_at IS NOT NULL AND opened_at >= TIMESTAMP '2024-04-30'
)
SELECT priority_tier,
       count(*) AS total_cases,
       count(*) FILTER (taken <= target) AS within_sla,
       count(*) FILTER (taken > target) AS breached_sla,
       round((100 * within_sla / total_cases)::DECIMAL(28, 9), 2)::DOUBLE AS sla_compliance_pct,
       round(avg(taken)::DECIMAL(28, 9), 1)::DOUBLE AS avg_resolution_hours,
       any_value(target) AS sla_target_hours
FROM cases
GROUP BY priority_tier
