SELECT
    entry_id,
    coalesce(user_key, '-1') AS user_key,
    coalesce(project_key, '-1') AS project_key,
    coalesce(task_key, '-1') AS task_key,
    strftime(work_date, '%Y%m%d')::INTEGER AS date_key,
    hours_worked,
    round((hours_worked * coalesce(hourly_rate, 70))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS labor_cost,
    progress_pct,
    activity_description,
    seen_through
FROM judged_entries
LEFT JOIN users_seen USING (seen_through, user_id)
LEFT JOIN projects_seen USING (seen_through, project_id)
LEFT JOIN tasks_seen USING (seen_through, task_id)
WHERE valid
