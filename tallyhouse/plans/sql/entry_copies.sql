SELECT
    trim(entry_id, ' ') AS entry_id,
    trim(project_id, ' ') AS project_id,
    trim(task_id, ' ') AS task_id,
    user_id,
    try_cast(nullif(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE) AS work_date,
    hours_worked,
    coalesce(progress_pct, 0) AS progress_pct,
    trim(activity_description, ' ') AS activity_description,
    _source_file,
    is_billable,
    log_position,
    extracted,
    system_name,
    landed_at::DATE AS landed_date
FROM flatten_time_exports
JOIN parsed_exports ON source_file = _source_file
