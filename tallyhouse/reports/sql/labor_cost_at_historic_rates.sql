SELECT
    project_id,
    sum(labor_cost::DECIMAL(38, 6))::DOUBLE AS current_cost,
    sum(round((hours_worked * coalesce(hourly_rate, 70))::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS historic_card_cost,
    sum(round((hours_worked * coalesce(source_rate, 70))::VARCHAR::DECIMAL(38, 20), 2))::DOUBLE AS historic_source_cost
FROM (
    SELECT project_key, hours_worked, labor_cost, hourly_rate, source_rate
    FROM dated_timesheet
    LEFT JOIN user_versions USING (user_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id ORDER BY extract_date > work_date, abs(extract_date - work_date)
    )
)
JOIN dim_project USING (project_key)
GROUP BY project_id
