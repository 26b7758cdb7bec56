-- Bronze time exports without the time of the run.
SELECT system_name, export_version, extracted_at, record_count, logs, source_file AS _source_file FROM time_exports
