SELECT
    md5(task_id) AS task_key, task_id, project_id, assigned_user_id, task_name, priority, status, estimated_hours,
    extract_date
FROM judged_tasks
WHERE valid
