SELECT user_id, full_name, email, department, role, hourly_rate, is_active
FROM judged_users
WHERE is_newest AND valid
