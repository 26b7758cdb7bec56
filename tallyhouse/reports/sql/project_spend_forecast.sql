WITH points AS (
    SELECT days.project_key, x, coalesce(sum(labor + invoiced), 0) AS y
    FROM (SELECT project_key, unnest(range(56))::INTEGER AS x FROM dim_project) days
    LEFT JOIN spend_ledger ON spend_ledger.project_key = days.project_key AND day <= DATE '2026-09-20' - 55 + x
    GROUP BY ALL
), lines AS (
    -- The least-squares slope through n evenly spaced points is 6 * sum((2x - n + 1) * y) / (n^3 - n).
    SELECT project_key, max(y)::DOUBLE AS spend_to_date, (6 * sum((2 * x - 55) * y))::DOUBLE / 175560 AS daily_trend
    FROM points
    GROUP BY project_key
)
SELECT
    project_id, spend_to_date, daily_trend,
    spend_to_date + daily_trend * greatest(due_date - DATE '2026-09-20', 0) AS forecast_at_due,
    forecast_at_due / nullif(budget_amount, 0) * 100 AS forecast_burn_pct
FROM dim_project
JOIN lines USING (project_key)
