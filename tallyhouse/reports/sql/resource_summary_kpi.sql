SELECT
    user_id, full_name, department, role, hourly_rate, is_active,
    coalesce(days, 0) AS active_working_days,
    coalesce(round(hours, 1), 0)::DOUBLE AS total_logged_hours,
    coalesce(round(cost, 2), 0)::DOUBLE AS total_cost_generated,
    round((hours::DOUBLE / days)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_daily_hours,
    coalesce(projects, 0) AS total_assigned_projects
FROM dim_user
LEFT JOIN (
    SELECT
        user_key, count(DISTINCT date_key) AS days, count(DISTINCT project_key) AS projects,
        sum(hours_worked::DECIMAL(38, 6)) AS hours, sum(labor_cost::DECIMAL(38, 6)) AS cost
    FROM fact_timesheet
    GROUP BY user_key
) USING (user_key)
