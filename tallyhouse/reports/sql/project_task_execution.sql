SELECT project_name, * EXCLUDE (task_key, project_id, project_name) FROM agg_task_overview
