-- What the effort models are given, without their predictions.
SELECT
    task_id,
    CASE
        WHEN task_status <> 'Done' OR actual_hours_logged = 0 THEN 'score'
        WHEN task_key < '3' THEN 'test'
        ELSE 'train'
    END AS split,
    estimated_hours,
    CASE WHEN split <> 'score' THEN actual_hours_logged END AS actual_hours,
    actual_hours > estimated_hours AS overran
FROM agg_task_overview
