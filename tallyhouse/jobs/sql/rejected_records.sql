-- The quarantine without the time of the run.
SELECT 'bronze_' || entity AS source_table, coalesce(id, 'UNKNOWN') AS record_id, issue_reason
FROM verdicts
WHERE NOT valid
