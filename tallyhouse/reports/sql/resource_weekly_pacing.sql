SELECT
    full_name,
    date_trunc('week', work_date)::DATE AS work_week,
    round(sum(hours_worked::DECIMAL(38, 6)), 1)::DOUBLE AS weekly_hours
FROM silver_timetracking
JOIN dim_user USING (user_id)
WHERE year(work_date) = 2026
GROUP BY ALL
