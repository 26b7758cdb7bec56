SELECT
    project_id, finish_month, count(*) AS finished_tasks, avg(cycle_days) AS avg_cycle_days,
    max(cycle_days)::INTEGER AS longest_cycle_days, sum(active_days) / sum(cycle_days) * 100 AS flow_efficiency_pct
FROM (
    SELECT
        task_id, date_trunc('month', max(work_date))::DATE AS finish_month,
        max(work_date) - min(work_date) + 1 AS cycle_days, count(DISTINCT work_date) AS active_days
    FROM silver_timetracking
    GROUP BY task_id
)
JOIN dim_task USING (task_id)
SEMI JOIN dim_project USING (project_id)
WHERE status = 'Done'
GROUP BY project_id, finish_month
