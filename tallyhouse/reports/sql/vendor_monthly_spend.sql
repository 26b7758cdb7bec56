SELECT
    vendor_name, spend_month, invoices, projects, billed::DOUBLE AS spend,
    billed::DOUBLE / nullif(sum(billed) OVER (PARTITION BY spend_month), 0)::DOUBLE * 100 AS share_pct,
    rank() OVER (PARTITION BY spend_month ORDER BY billed DESC)::INTEGER AS spend_rank
FROM (
    SELECT
        vendor_name, date_trunc('month', expense_date)::DATE AS spend_month, count(*) AS invoices,
        count(DISTINCT project_id) FILTER (project_id <> '') AS projects, sum(amount::DECIMAL(38, 6)) AS billed
    FROM silver_expenses
    WHERE expense_date IS NOT NULL
    GROUP BY ALL
)
