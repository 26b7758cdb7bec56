SELECT
    md5(project_id) AS project_key, project_id, project_name, status, start_date, due_date, budget_hours, budget_amount,
    extract_date
FROM judged_projects
WHERE valid
