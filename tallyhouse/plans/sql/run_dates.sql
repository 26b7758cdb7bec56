SELECT extract_date AS run_date FROM user_extracts
UNION SELECT extract_date FROM project_extracts
UNION SELECT extract_date FROM task_extracts
