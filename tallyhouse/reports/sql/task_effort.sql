SELECT
    task_key,
    round(sum(hours_worked::DECIMAL(38, 6)), 1)::DOUBLE AS actual_hours_logged,
    round(sum(labor_cost::DECIMAL(38, 6)), 2)::DOUBLE AS total_labor_cost,
    max(progress_pct) AS latest_progress_pct,
    count(*) AS total_work_sessions
FROM fact_timesheet
SEMI JOIN dim_task USING (task_key)
GROUP BY task_key
