SELECT *, billable_hours / nullif(billable_hours + non_billable_hours, 0) * 100 AS billable_share_pct
FROM (
    SELECT
        user_id, date_trunc('month', work_date)::DATE AS work_month, department,
        coalesce(sum(hours_worked::DECIMAL(38, 6)) FILTER (is_billable), 0)::DOUBLE AS billable_hours,
        coalesce(sum(hours_worked::DECIMAL(38, 6)) FILTER (NOT is_billable), 0)::DOUBLE AS non_billable_hours,
        coalesce(sum(hours_worked::DECIMAL(38, 6)) FILTER (is_billable IS NULL), 0)::DOUBLE AS unmarked_hours
    FROM judged_entries
    JOIN dim_user USING (user_id)
    WHERE is_newest AND valid
    GROUP BY ALL
)
