SELECT
    user_id,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(full_name, ' ')), ' ')], ' ') AS full_name,
    lower(trim(email, ' ')) AS email,
    trim(department, ' ') AS department,
    trim(role, ' ') AS role,
    CASE WHEN isfinite(hourly_rate) THEN hourly_rate END AS hourly_rate,
    is_active,
    extract_date
FROM user_extracts
