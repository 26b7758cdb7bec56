SELECT *, count(*) OVER same_expense AS copies, isinf(seen_through) AS is_newest
FROM expense_copies
JOIN viewpoints ON landed_date <= seen_through
WINDOW same_expense AS (PARTITION BY seen_through, expense_id)
QUALIFY 1 = row_number() OVER (same_expense ORDER BY created DESC, source_file DESC)
