SELECT
    task_id,
    max(work_date) AS last_report_date,
    last(progress_pct ORDER BY work_date, progress_pct) AS current_progress_pct,
    max(progress_pct) AS peak_progress_pct,
    count(*) FILTER (progress_pct < before) AS regressions,
    greatest(max(before::DECIMAL(18, 6) - progress_pct::DECIMAL(18, 6)), 0)::DOUBLE AS largest_drop
FROM (
    SELECT *, lag(progress_pct) OVER (PARTITION BY task_id ORDER BY work_date, progress_pct) AS before
    FROM silver_timetracking
    WHERE progress_pct > 0
)
GROUP BY task_id
