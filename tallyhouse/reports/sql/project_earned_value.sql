SELECT
    project_id,
    budget_amount * coalesce(completion, 0) AS earned_value,
    budget_amount * (greatest(least(DATE '2026-09-20', due_date) - start_date + 1, 0) / (due_date - start_date + 1))
        AS planned_value,
    actual_cost,
    earned_value / nullif(actual_cost, 0) AS cost_performance_index,
    earned_value / nullif(planned_value, 0) AS schedule_performance_index,
    actual_cost / nullif(completion, 0) AS estimate_at_completion
FROM dim_project
JOIN (SELECT project_id, total_actual_cost AS actual_cost FROM agg_project_overview) USING (project_id)
LEFT JOIN (
    SELECT
        project_id,
        sum(latest_progress_pct::DECIMAL(38, 6) * estimated_hours)::DOUBLE / (100 * sum(estimated_hours)) AS completion
    FROM agg_task_overview
    GROUP BY project_id
) USING (project_id)
