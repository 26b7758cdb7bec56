SELECT
    *,
    count(*) OVER same_user AS copies,
    user_id IS NOT NULL AND contains(email, '@') AND hourly_rate > 0 AS valid,
    concat_ws('; ',
        if(user_id IS NULL, 'Null user_id', NULL),
        if(NOT contains(email, '@'), 'Invalid email format', NULL),
        if(hourly_rate <= 0, 'Non-positive hourly rate', NULL)
    ) AS issue_reason,
    extract_date = max(extract_date) OVER () AS is_newest
FROM user_copies
WINDOW same_user AS (PARTITION BY extract_date, user_id)
QUALIFY 1 = row_number() OVER (
    same_user ORDER BY full_name DESC, email DESC, department DESC, role DESC, hourly_rate DESC, is_active DESC
)
