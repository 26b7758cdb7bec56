-- What the category model is given, without its suggestions.
SELECT
    expense_id,
    CASE WHEN coalesce(category, '') = '' THEN 'score' WHEN md5(expense_id) < '3' THEN 'test' ELSE 'train' END AS split,
    category
FROM silver_expenses
