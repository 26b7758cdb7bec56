SELECT table_name, row_count, coalesce(amount, 0)::DOUBLE AS control_total
FROM (
    SELECT 'dim_user', count(*), sum(hourly_rate::DECIMAL(38, 6)) FROM dim_user
    UNION ALL SELECT 'dim_project', count(*), sum(budget_amount::DECIMAL(38, 6)) FROM dim_project
    UNION ALL SELECT 'dim_task', count(*), sum(estimated_hours::DECIMAL(38, 6)) FROM dim_task
    UNION ALL SELECT 'dim_date', count(*), sum(day_of_month::DECIMAL(38, 6)) FROM dim_date
    UNION ALL SELECT 'fact_timesheet', count(*), sum(labor_cost::DECIMAL(38, 6)) FROM fact_timesheet
    UNION ALL SELECT 'fact_expenses', count(*), sum(expense_amount::DECIMAL(38, 6)) FROM fact_expenses
    UNION ALL SELECT 'fact_project_documents', count(*), sum(file_size_mb::DECIMAL(38, 6)) FROM fact_project_documents
    UNION ALL SELECT 'agg_task_overview', count(*), sum(actual_hours_logged::DECIMAL(38, 6)) FROM agg_task_overview
    UNION ALL SELECT 'agg_project_overview', count(*), sum(total_actual_cost::DECIMAL(38, 6)) FROM agg_project_overview
    UNION ALL SELECT 'fact_task_snapshot', count(*), sum(actual_hours_logged::DECIMAL(38, 6)) FROM agg_task_overview
    UNION ALL SELECT 'fact_project_snapshot', count(*), sum(total_actual_cost::DECIMAL(38, 6)) FROM agg_project_overview
) AS totals (table_name, row_count, amount)
