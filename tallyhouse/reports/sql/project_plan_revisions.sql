SELECT
    later.project_id, later.extract_date AS revised_on, later.budget_hours, later.budget_amount, later.due_date,
    round((later.budget_hours - earlier.budget_hours)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS hours_change,
    round((later.budget_amount - earlier.budget_amount)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS amount_change,
    (later.due_date - earlier.due_date)::INTEGER AS days_slipped
FROM project_versions AS later
ASOF JOIN project_versions AS earlier ON later.project_id = earlier.project_id AND later.extract_date > earlier.extract_date
WHERE later.budget_hours <> earlier.budget_hours
    OR later.budget_amount <> earlier.budget_amount
    OR later.due_date <> earlier.due_date
