-- The stored days are those of run_dates; one on which no extract came was filled in.
SELECT
    project_id, snapshot_date,
    snapshot_date NOT IN (
        SELECT extract_date FROM user_extracts
        UNION SELECT extract_date FROM project_extracts
        UNION SELECT extract_date FROM task_extracts
    ) AS backfilled,
    budget_amount, actual_hours, total_actual_cost, total_tasks, total_documents,
    coalesce(estimated, 0)::BIGINT AS estimated_hours, coalesce(logged, 0)::DOUBLE AS task_hours
FROM fact_project_snapshot
LEFT JOIN (
    SELECT
        project_id, snapshot_date, sum(estimated_hours) AS estimated, sum(actual_hours_logged::DECIMAL(38, 6)) AS logged
    FROM fact_task_snapshot
    GROUP BY ALL
) USING (project_id, snapshot_date)
