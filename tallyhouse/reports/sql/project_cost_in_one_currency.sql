WITH invoices AS (
    SELECT
        invoice.project_id, invoice.amount, invoice.expense_date,
        coalesce(nullif(upper(trim(sidecar.currency, ' ')), ''), 'EUR') AS code
    FROM silver_expenses AS invoice
    JOIN landed_sidecars AS sidecar USING (raw_uri)
), costs AS (
    SELECT project_id, code, if(code = 'EUR', amount, (
        SELECT round((amount * eur_per_unit)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        FROM exchange_rates
        WHERE upper(trim(currency, ' ')) = code AND rate_date <= expense_date
            AND isfinite(eur_per_unit) AND eur_per_unit > 0
        ORDER BY rate_date DESC, rate_id DESC
        LIMIT 1
    )) AS cost
    FROM invoices
), invoiced AS (
    SELECT
        project_id, round(sum(cost::DECIMAL(38, 6)), 2)::DOUBLE AS in_eur,
        count(cost) FILTER (code <> 'EUR') AS converted, count(*) FILTER (cost IS NULL) AS unconverted
    FROM costs
    GROUP BY ALL
)
SELECT
    project_id, budget_amount, labor_cost, coalesce(in_eur, 0) AS non_labor_cost,
    round((labor_cost + non_labor_cost)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_actual_cost,
    round((budget_amount - (labor_cost + non_labor_cost))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS financial_variance,
    round(((labor_cost + non_labor_cost) / nullif(budget_amount, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        AS cost_burn_rate_pct,
    coalesce(converted, 0) AS converted_invoices,
    coalesce(unconverted, 0) AS unconverted_invoices
FROM (SELECT project_id, budget_amount, labor_cost FROM agg_project_overview)
LEFT JOIN invoiced USING (project_id)
