SELECT project_id, project_name, status, start_date, due_date, budget_hours, budget_amount
FROM judged_projects
WHERE is_newest AND valid
