-- All the values behind the estimated quantiles of actual over estimated effort.
SELECT assignee_department, priority, list_sort(list(actual_hours_logged / estimated_hours)) AS sorted_values
FROM agg_task_overview
WHERE task_status = 'Done' AND actual_hours_logged > 0
GROUP BY ALL
