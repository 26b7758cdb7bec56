SELECT *, round((restated_hours - reported_hours)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS hours_difference
FROM (
    SELECT
        snapshot.project_id, snapshot_date, actual_hours AS reported_hours,
        coalesce(round(sum(hours_worked::DECIMAL(38, 6)), 2), 0)::DOUBLE AS restated_hours
    FROM fact_project_snapshot snapshot
    LEFT JOIN silver_timetracking entry ON entry.project_id = snapshot.project_id AND work_date <= snapshot_date
    GROUP BY ALL
)
