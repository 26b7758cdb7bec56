SELECT
    row_number() OVER (ORDER BY number DESC, entry_id DESC)::INTEGER AS recency_rank,
    entry_id, project_id, task_id, user_id, work_date, hours_worked, progress_pct
FROM (
    SELECT *, try_cast(entry_id[5:] AS BIGINT) AS number
    FROM silver_timetracking
    WHERE regexp_full_match(entry_id, 'LOG-[0-9]{1,18}')
    QUALIFY 1 = row_number() OVER (PARTITION BY task_id ORDER BY number DESC, entry_id DESC)
)
QUALIFY recency_rank <= 5
