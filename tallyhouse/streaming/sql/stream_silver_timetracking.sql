SELECT * FROM silver_timetracking
