SELECT *, count(*) OVER same_document AS copies, isinf(seen_through) AS is_newest
FROM document_copies
JOIN viewpoints ON landed_date <= seen_through
WINDOW same_document AS (PARTITION BY seen_through, document_id)
QUALIFY 1 = row_number() OVER (same_document ORDER BY created DESC, source_file DESC)
