SELECT
    *,
    count(*) OVER same_entry AS copies,
    entry_id IS NOT NULL AND coalesce(task_id, '') <> '' AND hours_worked > 0 AND hours_worked <= 24
        AND work_date <= today AND progress_pct BETWEEN 0 AND 100 AS valid,
    concat_ws('; ',
        if(entry_id IS NULL, 'Null entry_id', NULL),
        if(coalesce(task_id, '') = '', 'Missing task_id foreign key', NULL),
        if(hours_worked <= 0 OR hours_worked > 24, 'hours_worked must be between 0 and 24', NULL),
        if(work_date > today, 'Future work_date', NULL),
        if(progress_pct NOT BETWEEN 0 AND 100, 'progress_pct must be between 0 and 100', NULL)
    ) AS issue_reason,
    isinf(seen_through) AS is_newest
FROM entry_copies
JOIN viewpoints ON landed_date <= seen_through
WINDOW same_entry AS (PARTITION BY seen_through, entry_id)
QUALIFY 1 = row_number() OVER (same_entry ORDER BY extracted DESC, _source_file DESC, log_position DESC)
