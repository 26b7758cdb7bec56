WITH under_way AS (
    SELECT
        task_id, task_name, assignee_name, project_name, task_status AS current_status,
        actual_hours_logged AS stalled_hours, snapshot_date
    FROM fact_task_snapshot
    WHERE task_status IN ('In Progress', 'Blocked')
), days AS (
    SELECT list(DISTINCT snapshot_date ORDER BY snapshot_date) AS dates FROM under_way
)
SELECT *, (SELECT dates[-2] FROM days) AS stalled_since_date
FROM (
    SELECT * EXCLUDE (snapshot_date) FROM under_way WHERE snapshot_date = (SELECT dates[-1] FROM days)
    INTERSECT
    SELECT * EXCLUDE (snapshot_date) FROM under_way WHERE snapshot_date = (SELECT dates[-2] FROM days)
)
