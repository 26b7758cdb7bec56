SELECT
    project_id, count(*) AS people, sum(worked)::DOUBLE AS hours,
    first(user_id ORDER BY worked DESC, user_id DESC) AS top_user_id,
    max(worked)::DOUBLE / hours * 100 AS top_user_share_pct,
    hours * hours / nullif(sum(round(worked * worked, 6)), 0)::DOUBLE AS effective_people
FROM (
    SELECT project_id, user_id, sum(hours_worked::DECIMAL(38, 6)) AS worked
    FROM silver_timetracking
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SEMI JOIN dim_project USING (project_id)
GROUP BY project_id
