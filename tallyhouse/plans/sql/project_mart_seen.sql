WITH labor AS (
    SELECT seen_through, project_key, sum(hours_worked::DECIMAL(38, 6)) AS hours, sum(labor_cost::DECIMAL(38, 6)) AS cost
    FROM timesheet_seen GROUP BY ALL
), invoiced AS (
    SELECT seen_through, project_id, sum(amount::DECIMAL(38, 6)) AS amount FROM judged_expenses WHERE valid GROUP BY ALL
), stored AS (
    SELECT seen_through, project_id, count(*) AS files, sum(file_size_mb::DECIMAL(38, 6)) AS megabytes
    FROM judged_documents WHERE valid GROUP BY ALL
), planned AS (
    SELECT
        seen_through, project_id, count(*) AS tasks,
        count(*) FILTER (task_status = 'Done') AS done, count(*) FILTER (task_status = 'Blocked') AS blocked,
        sum(latest_progress_pct::DECIMAL(38, 6))::DOUBLE / count(*) AS progress
    FROM task_mart_seen GROUP BY ALL
)
SELECT
    seen_through, project_key, project_id, project_name, status, budget_hours,
    round(coalesce(hours, 0), 2)::DOUBLE AS actual_hours,
    round((budget_hours - actual_hours)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS hours_variance,
    round((actual_hours / nullif(budget_hours, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS hours_burn_rate_pct,
    budget_amount,
    round(coalesce(cost, 0), 2)::DOUBLE AS labor_cost,
    round(coalesce(amount, 0), 2)::DOUBLE AS non_labor_cost,
    round((labor_cost + non_labor_cost)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_actual_cost,
    round((budget_amount - (labor_cost + non_labor_cost))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS financial_variance,
    round(((labor_cost + non_labor_cost) / nullif(budget_amount, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        AS cost_burn_rate_pct,
    coalesce(tasks, 0) AS total_tasks,
    coalesce(done, 0) AS completed_tasks,
    round((done / tasks * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS task_completion_pct,
    coalesce(files, 0) AS total_documents,
    round(coalesce(megabytes, 0), 2)::DOUBLE AS total_storage_mb,
    round((coalesce(progress, 0))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_task_progress_pct,
    coalesce(blocked, 0) AS blocked_tasks
FROM projects_seen
LEFT JOIN labor USING (seen_through, project_key)
LEFT JOIN invoiced USING (seen_through, project_id)
LEFT JOIN stored USING (seen_through, project_id)
LEFT JOIN planned USING (seen_through, project_id)
