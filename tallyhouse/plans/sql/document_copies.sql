SELECT
    *,
    document_id IS NOT NULL AND coalesce(project_id, '') <> '' AND file_size_mb > 0 AS valid,
    concat_ws('; ',
        if(document_id IS NULL, 'Null document_id', NULL),
        if(coalesce(project_id, '') = '', 'Missing project_id link', NULL),
        if(file_size_mb <= 0, 'Invalid file size', NULL)
    ) AS issue_reason
FROM (
    SELECT
        trim(document_id, ' ') AS document_id,
        trim(project_id, ' ') AS project_id,
        trim(task_id, ' ') AS task_id,
        trim(document_category, ' ') AS document_category,
        trim(file_name, ' ') AS file_name,
        upper(trim(file_extension, ' ')) AS file_type,
        round((file_size_bytes / 1048576)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS file_size_mb,
        raw_uri,
        nullif(lower(trim(sha256_checksum, ' ')), '') AS sha256_checksum,
        created,
        source_file,
        landed_at::DATE AS landed_date
    FROM landed_sidecars
    WHERE landed_sidecars.document_category <> 'vendor_invoice'
)
