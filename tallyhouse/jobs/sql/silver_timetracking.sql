SELECT entry_id, project_id, task_id, user_id, work_date, hours_worked, progress_pct, activity_description, _source_file
FROM judged_entries
WHERE is_newest AND valid
