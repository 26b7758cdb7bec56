SELECT
    project_id,
    sum(worked)::DOUBLE AS hours,
    sum(if(early, worked, 0))::DOUBLE AS before_start_hours,
    sum(if(late, worked, 0))::DOUBLE AS after_due_hours,
    sum(if(weekend, worked, 0))::DOUBLE AS weekend_hours,
    sum(if(inactive, worked, 0))::DOUBLE AS inactive_user_hours,
    sum(if(early OR late OR weekend OR inactive, worked, 0))::DOUBLE AS questionable_hours
FROM (
    SELECT
        project_id, hours_worked::DECIMAL(38, 6) AS worked, work_date < start_date AS early,
        work_date > due_date AS late, isodow(work_date) > 5 AS weekend, NOT is_active AS inactive
    FROM silver_timetracking
    JOIN dim_project USING (project_id)
    LEFT JOIN dim_user USING (user_id)
)
GROUP BY project_id
