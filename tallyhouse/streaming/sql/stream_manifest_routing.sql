SELECT
    source_file, entity, record_id,
    CASE valid WHEN true THEN 'passed' WHEN false THEN 'quarantined' ELSE 'dropped' END AS outcome,
    CASE WHEN NOT valid THEN issue_reason END AS issue_reason
FROM landed_sidecars
LEFT JOIN (
    SELECT source_file, 'documents' AS entity, document_id AS record_id, valid, issue_reason FROM document_copies
    UNION ALL
    SELECT source_file, 'expenses', expense_id, valid, issue_reason FROM expense_copies
) USING (source_file)
