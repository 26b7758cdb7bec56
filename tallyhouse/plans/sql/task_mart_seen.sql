SELECT
    *,
    round((actual_hours_logged - estimated_hours)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS hour_variance,
    round(
        (actual_hours_logged / if(latest_progress_pct = 0, 1, latest_progress_pct))::VARCHAR::DECIMAL(38, 20), 2
    )::DOUBLE AS hours_per_progress_pct,
    CASE
        WHEN task_status = 'Done' THEN 'Completed'
        WHEN task_status = 'Blocked' THEN 'Blocked / Impeded'
        WHEN actual_hours_logged > estimated_hours THEN 'Effort Overrun'
        WHEN latest_progress_pct < 30 AND actual_hours_logged > estimated_hours * 0.6::DOUBLE THEN 'Stalled Progress'
        ELSE 'On Track'
    END AS execution_health
FROM (
    SELECT
        task.seen_through, task.task_key, task_id, task_name, project.project_id, project_name,
        full_name AS assignee_name, department AS assignee_department, priority, task.status AS task_status,
        estimated_hours,
        coalesce(round(sum(hours_worked::DECIMAL(38, 6)), 1), 0)::DOUBLE AS actual_hours_logged,
        coalesce(max(progress_pct), 0) AS latest_progress_pct
    FROM tasks_seen task
    LEFT JOIN projects_seen project
        ON project.seen_through = task.seen_through AND project.project_id = task.project_id
    LEFT JOIN users_seen assignee ON assignee.seen_through = task.seen_through AND user_id = assigned_user_id
    LEFT JOIN timesheet_seen entry ON entry.seen_through = task.seen_through AND entry.task_key = task.task_key
    GROUP BY ALL
)
