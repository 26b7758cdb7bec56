SELECT * EXCLUDE (seen_through) FROM projects_seen WHERE isinf(seen_through)
