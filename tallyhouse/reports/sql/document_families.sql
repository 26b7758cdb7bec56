WITH RECURSIVE deliverables AS (
    SELECT * FROM judged_documents WHERE is_newest AND valid
), neighbours AS (
    SELECT one.document_id, other.document_id AS neighbour
    FROM deliverables one JOIN deliverables other USING (sha256_checksum)
    UNION
    SELECT one.document_id, other.document_id
    FROM deliverables one JOIN deliverables other USING (project_id, file_name)
    WHERE file_name <> ''
), reached (origin, document_id) AS (
    SELECT document_id, document_id FROM deliverables
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (document_id) WHERE neighbour > origin
)
SELECT
    document_id,
    family_id,
    count(*) OVER (PARTITION BY family_id) AS family_documents,
    (sum(file_size_mb::DECIMAL(38, 6)) OVER (PARTITION BY family_id))::DOUBLE AS family_storage_mb
FROM (SELECT document_id, min(origin) AS family_id FROM reached GROUP BY document_id)
JOIN deliverables USING (document_id)
