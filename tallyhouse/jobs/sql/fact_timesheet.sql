SELECT * EXCLUDE (seen_through) FROM timesheet_seen WHERE isinf(seen_through)
