SELECT * EXCLUDE (seen_through) FROM tasks_seen WHERE isinf(seen_through)
