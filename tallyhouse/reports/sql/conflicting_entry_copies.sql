SELECT conflicts.*, hours_worked AS silver_hours
FROM (
    SELECT
        entry_id,
        count(*) AS copies,
        count(DISTINCT (project_id, task_id, user_id, work_date, hours_worked, progress_pct)) AS versions,
        count(DISTINCT _source_file) AS files,
        min(hours_worked) AS min_hours,
        max(hours_worked) AS max_hours
    FROM entry_copies
    WHERE entry_id IS NOT NULL
    GROUP BY entry_id
    HAVING versions > 1
) conflicts
LEFT JOIN silver_timetracking USING (entry_id)
