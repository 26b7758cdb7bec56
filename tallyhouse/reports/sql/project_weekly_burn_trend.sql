SELECT
    project_name,
    work_week,
    round(sum(sum(labor)) OVER so_far, 2)::DOUBLE AS cumulative_labor_spend,
    round(sum(sum(invoiced)) OVER so_far, 2)::DOUBLE AS cumulative_expense_spend,
    round(sum(sum(labor + invoiced)) OVER so_far, 2)::DOUBLE AS cumulative_total_spend
FROM (SELECT *, date_trunc('week', day)::DATE AS work_week FROM spend_ledger WHERE year(day) = 2026)
JOIN dim_project USING (project_key)
GROUP BY project_name, work_week, project_key
WINDOW so_far AS (PARTITION BY project_name ORDER BY work_week, project_key)
