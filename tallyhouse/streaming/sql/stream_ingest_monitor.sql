SELECT
    landed_at::DATE AS landed_date,
    time_exports.system_name,
    count(DISTINCT source_file) AS files,
    count(*) FILTER (_source_file IS NULL) AS empty_files,
    count(_source_file) AS entries,
    count(*) FILTER (landed_at::DATE - work_date > 7) AS late_entries
FROM time_exports
LEFT JOIN entry_copies ON _source_file = source_file
GROUP BY ALL
