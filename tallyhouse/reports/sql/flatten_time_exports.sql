SELECT
    source_file AS _source_file,
    (number - 1)::INTEGER AS log_position,
    entry ->> '$.entry_id' AS entry_id,
    entry ->> '$.project_id' AS project_id,
    entry ->> '$.task_id' AS task_id,
    if(json_type(entry, '$.user_id') LIKE '%INT', try_cast(entry ->> '$.user_id' AS BIGINT), NULL) AS user_id,
    entry ->> '$.date' AS date,
    try_cast((entry -> '$.hours_worked')::VARCHAR AS DOUBLE) AS hours_worked,
    try_cast((entry -> '$.progress_pct')::VARCHAR AS DOUBLE) AS progress_pct,
    entry ->> '$.activity_description' AS activity_description,
    if(json_type(entry, '$.is_billable') = 'BOOLEAN', (entry ->> '$.is_billable') = 'true', NULL) AS is_billable
FROM (SELECT source_file, unnest(entries) AS entry, generate_subscripts(entries, 1) AS number FROM parsed_exports)
