SELECT
    expense_id, lag(expense_id) OVER series AS previous_expense_id, project_id, vendor_name, amount, expense_date,
    (expense_date - lag(expense_date) OVER series)::INTEGER AS days_apart
FROM silver_expenses
WHERE expense_date IS NOT NULL AND vendor_name <> '' AND project_id <> ''
WINDOW series AS (PARTITION BY project_id, vendor_name, amount ORDER BY expense_date, expense_id)
QUALIFY days_apart <= 7
