SELECT
    user_id, work_date, sum(hours_worked::DECIMAL(38, 6))::DOUBLE AS total_hours, count(*) AS entries,
    count(DISTINCT task_id) AS tasks, max(hours_worked) AS longest_entry_hours
FROM silver_timetracking
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING sum(hours_worked::DECIMAL(38, 6)) > 24
