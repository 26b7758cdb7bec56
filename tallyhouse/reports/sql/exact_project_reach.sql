SELECT project_id, work_month, count(*) AS entries, count(DISTINCT user_id) AS users, count(DISTINCT task_id) AS tasks
FROM (SELECT *, date_trunc('month', work_date)::DATE AS work_month FROM silver_timetracking)
SEMI JOIN dim_project USING (project_id)
GROUP BY project_id, ROLLUP (work_month)
