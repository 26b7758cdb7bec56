SELECT
    later.snapshot_date,
    coalesce(earlier.execution_health, 'New') AS from_health,
    later.execution_health AS to_health,
    count(*) AS tasks,
    (
        sum(later.actual_hours_logged::DECIMAL(38, 6))
        - sum(coalesce(earlier.actual_hours_logged, 0)::DECIMAL(38, 6))
    )::DOUBLE AS hours_added
FROM fact_task_snapshot later
JOIN snapshot_steps USING (snapshot_date)
LEFT JOIN fact_task_snapshot earlier ON earlier.task_id = later.task_id AND earlier.snapshot_date = previous_date
GROUP BY ALL
