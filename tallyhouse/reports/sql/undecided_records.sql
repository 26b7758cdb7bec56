SELECT 'bronze_' || entity AS source_table, id AS record_id, 'Rule could not be evaluated' AS issue_reason, null_columns
FROM verdicts
WHERE valid IS NULL
