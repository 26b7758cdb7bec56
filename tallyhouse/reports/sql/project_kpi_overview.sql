SELECT
    * EXCLUDE (project_key, task_completion_pct, avg_task_progress_pct, total_documents, total_storage_mb),
    task_completion_pct, avg_task_progress_pct, total_documents, total_storage_mb
FROM agg_project_overview
