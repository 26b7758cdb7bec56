SELECT fact_timesheet.*, user_id, work_date
FROM fact_timesheet
JOIN silver_timetracking USING (entry_id)
