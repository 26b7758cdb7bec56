SELECT
    project_id, currency, invoices, billed::DOUBLE AS amount,
    billed::DOUBLE / (sum(billed) OVER (PARTITION BY project_id))::DOUBLE * 100 AS share_pct
FROM (
    SELECT
        invoice.project_id, nullif(upper(trim(sidecar.currency, ' ')), '') AS currency, count(*) AS invoices,
        sum(invoice.amount::DECIMAL(38, 6)) AS billed
    FROM silver_expenses AS invoice
    JOIN landed_sidecars AS sidecar USING (raw_uri)
    GROUP BY ALL
)
SEMI JOIN dim_project USING (project_id)
