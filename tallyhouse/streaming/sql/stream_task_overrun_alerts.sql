SELECT
    task_id, estimated_hours, max(so_far)::DOUBLE AS logged_hours,
    first(entry_id ORDER BY work_date, entry_id) AS crossing_entry_id, min(work_date) AS crossing_date
FROM (
    SELECT *, sum(hours_worked::DECIMAL(38, 6)) OVER (PARTITION BY task_id ORDER BY work_date, entry_id) AS so_far
    FROM silver_timetracking
)
JOIN dim_task USING (task_id)
WHERE so_far > estimated_hours
GROUP BY task_id, estimated_hours
