SELECT
    document_id, coalesce(project_key, '-1') AS project_key, coalesce(task_key, '-1') AS task_key,
    file_name, file_type, file_size_mb, 1 AS document_count
FROM silver_documents
LEFT JOIN dim_project USING (project_id)
LEFT JOIN dim_task USING (task_id)
