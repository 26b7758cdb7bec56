-- The quarantine audit without the time of the run.
SELECT source_table, issue_reason, count(*) AS rejected_records_count FROM rejected_records GROUP BY ALL
