SELECT
    source_file, system_name, record_count,
    coalesce(len(entries), 0) AS parsed_entries,
    (SELECT count(*) FROM silver_timetracking WHERE _source_file = source_file) AS silver_entries,
    CASE
        WHEN entries IS NULL THEN 'unreadable'
        WHEN record_count IS NULL THEN 'undeclared'
        WHEN len(entries) < record_count THEN 'short'
        WHEN len(entries) > record_count THEN 'surplus'
        ELSE 'complete'
    END AS verdict
FROM parsed_exports
