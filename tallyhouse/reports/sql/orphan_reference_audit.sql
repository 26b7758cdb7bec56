SELECT fact_table, reference_column, missing_id, count(*) AS fact_rows, sum(measure::DECIMAL(38, 6))::DOUBLE AS measure_total
FROM (
    SELECT 'fact_timesheet', 'user_id', user_id::VARCHAR, hours_worked
    FROM silver_timetracking ANTI JOIN dim_user USING (user_id)
    UNION ALL
    SELECT 'fact_timesheet', 'project_id', project_id::VARCHAR, hours_worked
    FROM silver_timetracking ANTI JOIN dim_project USING (project_id)
    UNION ALL
    SELECT 'fact_timesheet', 'task_id', task_id::VARCHAR, hours_worked
    FROM silver_timetracking ANTI JOIN dim_task USING (task_id)
    UNION ALL
    SELECT 'fact_expenses', 'project_id', project_id::VARCHAR, amount
    FROM silver_expenses ANTI JOIN dim_project USING (project_id)
    UNION ALL
    SELECT 'fact_project_documents', 'project_id', project_id::VARCHAR, file_size_mb
    FROM silver_documents ANTI JOIN dim_project USING (project_id)
    UNION ALL
    SELECT 'fact_project_documents', 'task_id', task_id::VARCHAR, file_size_mb
    FROM silver_documents ANTI JOIN dim_task USING (task_id)
) AS misses (fact_table, reference_column, missing_id, measure)
GROUP BY ALL
