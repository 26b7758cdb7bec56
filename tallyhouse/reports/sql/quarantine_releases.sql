SELECT
    entry_id,
    min(today) FILTER (NOT valid) AS first_quarantined,
    max(today) FILTER (NOT valid) AS last_quarantined,
    count(*) FILTER (NOT valid) AS runs_quarantined,
    arg_max(issue_reason, today) FILTER (NOT valid) AS last_reason,
    arg_max(CASE valid WHEN true THEN 'released' WHEN false THEN 'quarantined' ELSE 'dropped' END, today) AS final_state
FROM judged_entries
WHERE entry_id IS NOT NULL AND isfinite(seen_through)
GROUP BY entry_id
HAVING runs_quarantined > 0
