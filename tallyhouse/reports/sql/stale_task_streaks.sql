WITH under_way AS (
    SELECT * FROM fact_task_snapshot WHERE task_status IN ('In Progress', 'Blocked')
), days AS (
    SELECT DISTINCT snapshot_date AS day FROM fact_task_snapshot
)
SELECT
    task_id, task_status AS current_status, actual_hours_logged AS stalled_hours,
    min(day) AS unchanged_since, count(*) AS snapshots, (max(day) - min(day))::INTEGER AS days_stalled
FROM under_way newest
JOIN days ON day <= newest.snapshot_date
WHERE newest.snapshot_date = (SELECT max(day) FROM days)
    AND (SELECT count(*) FROM days since WHERE since.day >= days.day) = (
        SELECT count(*) FROM under_way same
        WHERE same.task_id = newest.task_id AND same.snapshot_date >= days.day
            AND same.actual_hours_logged = newest.actual_hours_logged
    )
GROUP BY ALL
HAVING count(*) > 1
