SELECT document_id, project_id, task_id, document_category, file_name, file_type, file_size_mb, raw_uri
FROM judged_documents
WHERE is_newest AND valid
