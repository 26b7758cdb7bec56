SELECT
    expense_id, coalesce(project_key, '-1') AS project_key, strftime(expense_date, '%Y%m%d')::INTEGER AS date_key,
    category, vendor_name, amount AS expense_amount, raw_uri
FROM silver_expenses
LEFT JOIN dim_project USING (project_id)
