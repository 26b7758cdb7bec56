-- The present survivors of all six entities. `valid` is null where a null left the rules undecided.
SELECT 'users' AS entity, user_id::VARCHAR AS id, copies, valid, issue_reason,
    concat_ws(',', if(email IS NULL, 'email', NULL), if(hourly_rate IS NULL, 'hourly_rate', NULL)) AS null_columns
FROM judged_users WHERE is_newest
UNION ALL
SELECT 'projects', project_id::VARCHAR, copies, valid, issue_reason,
    concat_ws(',',
        if(start_date IS NULL, 'start_date', NULL),
        if(due_date IS NULL, 'due_date', NULL),
        if(budget_hours IS NULL, 'budget_hours', NULL),
        if(budget_amount IS NULL, 'budget_amount', NULL)
    )
FROM judged_projects WHERE is_newest
UNION ALL
SELECT 'tasks', task_id::VARCHAR, copies, valid, issue_reason,
    concat_ws(',', if(estimated_hours IS NULL, 'estimated_hours', NULL), if(status IS NULL, 'status', NULL))
FROM judged_tasks WHERE is_newest
UNION ALL
SELECT 'timetracking', entry_id::VARCHAR, copies, valid, issue_reason,
    concat_ws(',', if(hours_worked IS NULL, 'hours_worked', NULL), if(work_date IS NULL, 'work_date', NULL))
FROM judged_entries WHERE is_newest
UNION ALL
SELECT 'documents', document_id::VARCHAR, copies, valid, issue_reason,
    concat_ws(',', if(file_size_mb IS NULL, 'file_size_mb', NULL))
FROM judged_documents WHERE is_newest
UNION ALL
SELECT 'expenses', expense_id::VARCHAR, copies, valid, issue_reason,
    concat_ws(',', if(amount IS NULL, 'amount', NULL))
FROM judged_expenses WHERE is_newest
