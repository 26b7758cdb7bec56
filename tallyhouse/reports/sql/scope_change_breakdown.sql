WITH later AS (
    SELECT project_id, task_id, snapshot_date, estimated_hours AS new
    FROM fact_task_snapshot JOIN snapshot_steps USING (snapshot_date)
), earlier AS (
    SELECT project_id, task_id, step.snapshot_date, estimated_hours AS old
    FROM fact_task_snapshot task JOIN snapshot_steps step ON task.snapshot_date = previous_date
)
SELECT
    project_id,
    snapshot_date,
    coalesce(sum(old), 0)::BIGINT AS previous_estimate,
    coalesce(sum(new), 0)::BIGINT AS current_estimate,
    coalesce(sum(new) FILTER (old IS NULL), 0)::BIGINT AS added_hours,
    coalesce(sum(old) FILTER (new IS NULL), 0)::BIGINT AS removed_hours,
    coalesce(sum(new - old) FILTER (new > old), 0)::BIGINT AS raised_hours,
    coalesce(sum(old - new) FILTER (new < old), 0)::BIGINT AS lowered_hours,
    (current_estimate - previous_estimate) / nullif(previous_estimate, 0) * 100 AS growth_pct
FROM later
FULL JOIN earlier USING (project_id, task_id, snapshot_date)
WHERE project_id IS NOT NULL
GROUP BY project_id, snapshot_date
