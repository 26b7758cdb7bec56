SELECT * EXCLUDE (seen_through), seen_through AS snapshot_date FROM task_mart_seen WHERE isfinite(seen_through)
