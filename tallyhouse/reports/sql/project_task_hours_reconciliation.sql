WITH work AS (
    SELECT entry.project_id AS booked_on, task.project_id AS owner, hours_worked::DECIMAL(38, 6) AS hours
    FROM silver_timetracking entry
    LEFT JOIN dim_task task USING (task_id)
)
SELECT
    project_id,
    (SELECT coalesce(sum(hours), 0)::DOUBLE FROM work WHERE booked_on = project_id) AS booked_hours,
    (SELECT coalesce(sum(hours), 0)::DOUBLE FROM work WHERE booked_on = project_id AND owner IS NULL)
        AS unknown_task_hours,
    (SELECT coalesce(sum(hours), 0)::DOUBLE FROM work WHERE booked_on = project_id AND owner <> booked_on)
        AS foreign_task_hours,
    (SELECT coalesce(sum(hours), 0)::DOUBLE FROM work WHERE owner = project_id AND booked_on IS DISTINCT FROM owner)
        AS booked_elsewhere_hours,
    (SELECT coalesce(sum(hours), 0)::DOUBLE FROM work WHERE owner = project_id) AS task_hours
FROM dim_project
