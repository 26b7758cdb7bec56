SELECT
    md5(user_id::VARCHAR) AS user_key, user_id, full_name, email, department, role,
    CASE
        WHEN regexp_matches(role, 'Senior|Lead') THEN 95
        WHEN regexp_matches(role, 'Engineer|Developer') THEN 80
        WHEN contains(role, 'Designer') THEN 75
        WHEN contains(role, 'QA') THEN 65
        ELSE 70
    END::DOUBLE AS hourly_rate,
    is_active, extract_date, judged_users.hourly_rate AS source_rate
FROM judged_users
WHERE valid
