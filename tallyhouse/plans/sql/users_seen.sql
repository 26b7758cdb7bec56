SELECT * EXCLUDE (extract_date, today, source_rate)
FROM user_versions
JOIN viewpoints ON extract_date <= seen_through
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY seen_through, user_id)
