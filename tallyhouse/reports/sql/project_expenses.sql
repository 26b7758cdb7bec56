SELECT project_name, expense_id, category, vendor_name, expense_date AS invoice_date, amount AS expense_amount, raw_uri
FROM silver_expenses
JOIN dim_project USING (project_id)
WHERE year(expense_date) = 2026
