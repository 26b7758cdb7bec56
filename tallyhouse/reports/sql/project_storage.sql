SELECT project_name, file_type, count(*) AS file_count, round(sum(file_size_mb::DECIMAL(38, 6)), 2)::DOUBLE AS storage_mb
FROM silver_documents
JOIN dim_project USING (project_id)
GROUP BY ALL
