SELECT task_id, project_id, assigned_user_id, task_name, priority, status, estimated_hours
FROM judged_tasks
WHERE is_newest AND valid
