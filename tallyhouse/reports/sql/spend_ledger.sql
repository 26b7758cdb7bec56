SELECT project_key, work_date AS day, labor_cost::DECIMAL(38, 6) AS labor, 0::DECIMAL(38, 6) AS invoiced
FROM dated_timesheet
UNION ALL
SELECT md5(project_id), expense_date, 0, amount::DECIMAL(38, 6)
FROM silver_expenses
WHERE expense_date IS NOT NULL
