SELECT
    CASE
        WHEN grouping(department) = 0 AND grouping(work_month) = 0 THEN 'department_month'
        WHEN grouping(department) = 0 THEN 'department'
        WHEN grouping(work_month) = 0 THEN 'month'
        ELSE 'total'
    END AS level,
    department,
    work_month,
    sum(hours_worked::DECIMAL(38, 6))::DOUBLE AS hours,
    sum(labor_cost::DECIMAL(38, 6))::DOUBLE AS labor_cost,
    count(DISTINCT user_key) AS people
FROM (SELECT *, date_trunc('month', work_date)::DATE AS work_month FROM dated_timesheet WHERE year(work_date) = 2026)
JOIN dim_user USING (user_key)
GROUP BY CUBE (department, work_month)
HAVING count(*) > 0
