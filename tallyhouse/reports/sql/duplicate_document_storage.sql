SELECT
    sha256_checksum,
    count(*) AS documents,
    count(DISTINCT project_id) AS projects,
    min(document_id) AS keep_document_id,
    sum(file_size_mb::DECIMAL(38, 6))::DOUBLE AS storage_mb,
    (sum(file_size_mb::DECIMAL(38, 6)) - arg_min(file_size_mb, document_id)::DECIMAL(38, 6))::DOUBLE AS reclaimable_mb
FROM judged_documents
WHERE is_newest AND valid AND sha256_checksum IS NOT NULL
GROUP BY sha256_checksum
HAVING count(*) > 1
