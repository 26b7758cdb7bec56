SELECT
    project_id, date_trunc('week', work_date)::DATE AS work_week, count(*) AS entries,
    sum(hours_worked::DECIMAL(38, 6))::DOUBLE AS hours, sum(labor_cost::DECIMAL(38, 6))::DOUBLE AS labor_cost
FROM dated_timesheet
JOIN dim_project USING (project_key)
GROUP BY ALL
