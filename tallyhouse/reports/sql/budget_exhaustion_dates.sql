SELECT
    project_id,
    budget_amount,
    coalesce(max(spent), 0)::DOUBLE AS dated_spend,
    min(day) FILTER (spent * 2 >= budget_amount::DECIMAL(38, 6)) AS reached_50_date,
    min(day) FILTER (spent * 5 >= budget_amount::DECIMAL(38, 6) * 4) AS reached_80_date,
    min(day) FILTER (spent >= budget_amount::DECIMAL(38, 6)) AS reached_100_date,
    (due_date - reached_100_date)::INTEGER AS days_before_due
FROM dim_project
LEFT JOIN (
    SELECT project_key, day, sum(labor + invoiced) OVER (PARTITION BY project_key ORDER BY day) AS spent
    FROM spend_ledger
) USING (project_key)
WHERE budget_amount > 0
GROUP BY project_id, budget_amount, due_date
