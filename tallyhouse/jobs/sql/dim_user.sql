SELECT * EXCLUDE (seen_through) FROM users_seen WHERE isinf(seen_through)
