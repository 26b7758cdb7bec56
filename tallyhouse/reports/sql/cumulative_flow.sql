SELECT
    project_id,
    snapshot_date,
    count(*) FILTER (task_status = 'To Do') AS to_do,
    count(*) FILTER (task_status = 'In Progress') AS in_progress,
    count(*) FILTER (task_status = 'Blocked') AS blocked,
    count(*) FILTER (task_status = 'Done') AS done,
    coalesce(sum(estimated_hours) FILTER (task_status <> 'Done'), 0)::BIGINT AS open_estimated_hours,
    done - lag(done) OVER (PARTITION BY project_id ORDER BY snapshot_date) AS done_change
FROM fact_task_snapshot
WHERE project_id IS NOT NULL
GROUP BY project_id, snapshot_date
