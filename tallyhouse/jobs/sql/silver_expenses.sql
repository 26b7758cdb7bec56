SELECT expense_id, project_id, expense_date, category, vendor_name, amount, raw_uri
FROM judged_expenses
WHERE is_newest AND valid
