SELECT * EXCLUDE (seen_through) FROM project_mart_seen WHERE isinf(seen_through)
