WITH versions AS (
    SELECT 'dim_user' AS dimension, user_key AS key, extract_date,
        json_array(full_name, email, department, role, hourly_rate, is_active)::VARCHAR AS content
    FROM user_versions
    UNION ALL
    SELECT 'dim_project', project_key, extract_date,
        json_array(project_name, status, start_date, due_date, budget_hours, budget_amount)
    FROM project_versions
    UNION ALL
    SELECT 'dim_task', task_key, extract_date,
        json_array(project_id, assigned_user_id, task_name, priority, status, estimated_hours)
    FROM task_versions
), extracts AS (
    SELECT 'dim_user' AS dimension, extract_date FROM user_extracts
    UNION SELECT 'dim_project', extract_date FROM project_extracts
    UNION SELECT 'dim_task', extract_date FROM task_extracts
), held AS (
    SELECT extracts.*, key, arg_max(content, versions.extract_date) AS held_content
    FROM extracts
    JOIN versions ON versions.dimension = extracts.dimension AND versions.extract_date < extracts.extract_date
    GROUP BY ALL
)
SELECT
    dimension,
    extract_date,
    count(content) FILTER (held_content IS NULL) AS inserted,
    count(*) FILTER (content <> held_content) AS changed,
    count(*) FILTER (content = held_content) AS unchanged,
    count(held_content) FILTER (content IS NULL) AS retained
FROM versions
FULL JOIN held USING (dimension, extract_date, key)
RIGHT JOIN extracts USING (dimension, extract_date)
GROUP BY ALL
