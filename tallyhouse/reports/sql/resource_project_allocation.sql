SELECT
    full_name, project_name, project_status, hours::DOUBLE AS hours_on_project, cost::DOUBLE AS cost_on_project,
    round((hours::DOUBLE / nullif(all_hours, 0)::DOUBLE * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS allocation_share_pct
FROM (
    SELECT
        full_name, project_name, status AS project_status,
        round(sum(hours_worked::DECIMAL(38, 6)), 1) AS hours,
        round(sum(labor_cost::DECIMAL(38, 6)), 2) AS cost,
        sum(hours) OVER (PARTITION BY full_name) AS all_hours
    FROM fact_timesheet
    JOIN dim_user USING (user_key)
    JOIN dim_project USING (project_key)
    GROUP BY full_name, project_name, status
)
