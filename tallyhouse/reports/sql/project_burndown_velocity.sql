WITH work AS (
    SELECT
        task.project_id, task_id, estimated_hours, date_trunc('week', work_date)::DATE AS work_week,
        hours_worked, progress_pct::DECIMAL(18, 6) AS progress
    FROM silver_timetracking
    JOIN dim_task task USING (task_id)
    WHERE task.project_id IN (SELECT project_id FROM dim_project)
), weeks AS (
    SELECT project_id, work_week, sum(hours_worked::DECIMAL(38, 6))::DOUBLE AS hours_worked FROM work GROUP BY ALL
), earned_per_task AS (
    SELECT
        weeks.*,
        estimated_hours::DECIMAL(20, 0) * 0.01 AS weight,
        max(progress) AS now,
        coalesce(max(progress) FILTER (work.work_week <= weeks.work_week - 7), 0) AS last_week,
        coalesce(max(progress) FILTER (work.work_week <= weeks.work_week - 28), 0) AS four_weeks_ago,
        task_id
    FROM weeks
    JOIN work ON work.project_id = weeks.project_id AND work.work_week <= weeks.work_week
    GROUP BY ALL
)
SELECT
    project_id, work_week, hours_worked,
    sum(weight * (now - last_week))::DOUBLE AS velocity_hours,
    (any_value(scope) - sum(weight * now))::DOUBLE AS remaining_hours,
    sum(weight * (now - four_weeks_ago))::DOUBLE / 4 AS avg_velocity_4w
FROM earned_per_task
JOIN (SELECT project_id, sum(estimated_hours)::BIGINT AS scope FROM dim_task GROUP BY ALL) USING (project_id)
GROUP BY project_id, work_week, hours_worked
