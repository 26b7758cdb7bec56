SELECT
    *,
    count(*) OVER same_task AS copies,
    task_id IS NOT NULL AND project_id IS NOT NULL AND estimated_hours > 0
        AND status IN ('To Do', 'In Progress', 'Done', 'Blocked') AS valid,
    concat_ws('; ',
        if(task_id IS NULL, 'Null task_id', NULL),
        if(project_id IS NULL, 'Missing project_id foreign key', NULL),
        if(estimated_hours <= 0, 'estimated_hours must be positive', NULL),
        if(status NOT IN ('To Do', 'In Progress', 'Done', 'Blocked'), 'Invalid task status', NULL)
    ) AS issue_reason,
    extract_date = max(extract_date) OVER () AS is_newest
FROM (
    SELECT
        trim(task_id, ' ') AS task_id,
        trim(project_id, ' ') AS project_id,
        assigned_user_id,
        trim(task_name, ' ') AS task_name,
        trim(priority, ' ') AS priority,
        trim(status, ' ') AS status,
        try_cast(trunc(estimated_hours) AS INTEGER) AS estimated_hours,
        extract_date
    FROM task_extracts
)
WINDOW same_task AS (PARTITION BY extract_date, task_id)
QUALIFY 1 = row_number() OVER (
    same_task
    ORDER BY project_id DESC, assigned_user_id DESC, task_name DESC, priority DESC, status DESC, estimated_hours DESC
)
