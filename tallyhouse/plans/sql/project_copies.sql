SELECT
    trim(project_id, ' ') AS project_id,
    trim(project_name, ' ') AS project_name,
    trim(status, ' ') AS status,
    try_cast(nullif(regexp_extract(start_date, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE) AS start_date,
    try_cast(nullif(regexp_extract(due_date, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE) AS due_date,
    CASE WHEN isfinite(budget_hours) THEN budget_hours END AS budget_hours,
    CASE WHEN isfinite(budget_amount) THEN budget_amount END AS budget_amount,
    extract_date
FROM project_extracts
