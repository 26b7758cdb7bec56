SELECT * EXCLUDE (seen_through) FROM task_mart_seen WHERE isinf(seen_through)
