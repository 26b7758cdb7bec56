SELECT
    *,
    count(*) OVER same_project AS copies,
    project_id IS NOT NULL AND start_date <= due_date AND budget_hours >= 0 AND budget_amount >= 0 AS valid,
    concat_ws('; ',
        if(project_id IS NULL, 'Null project_id', NULL),
        if(start_date > due_date, 'start_date exceeds due_date', NULL),
        if(budget_hours < 0, 'Negative budget_hours', NULL),
        if(budget_amount < 0, 'Negative budget_amount', NULL)
    ) AS issue_reason,
    extract_date = max(extract_date) OVER () AS is_newest
FROM project_copies
WINDOW same_project AS (PARTITION BY extract_date, project_id)
QUALIFY 1 = row_number() OVER (
    same_project
    ORDER BY project_name DESC, status DESC, start_date DESC, due_date DESC, budget_hours DESC, budget_amount DESC
)
