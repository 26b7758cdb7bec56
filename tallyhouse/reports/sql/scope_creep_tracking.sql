SELECT
    project_id, project_name, snapshot_date,
    sum(estimated_hours)::BIGINT AS total_estimated_effort,
    sum(actual_hours_logged::DECIMAL(38, 6))::DOUBLE AS total_actual_hours
FROM fact_task_snapshot
GROUP BY ALL
