SELECT
    assignee_name AS full_name, project_name,
    * EXCLUDE (task_key, project_id, project_name, assignee_name, assignee_department, hours_per_progress_pct)
FROM agg_task_overview
