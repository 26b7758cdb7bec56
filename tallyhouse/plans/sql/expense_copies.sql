SELECT
    *,
    expense_id IS NOT NULL AND project_id IS NOT NULL AND amount > 0 AS valid,
    concat_ws('; ',
        if(expense_id IS NULL, 'Null expense_id', NULL),
        if(project_id IS NULL, 'Missing project_id foreign key', NULL),
        if(amount <= 0, 'Amount must be greater than zero', NULL)
    ) AS issue_reason
FROM (
    SELECT
        trim(expense_id, ' ') AS expense_id,
        trim(project_id, ' ') AS project_id,
        try_cast(nullif(regexp_extract(expense_date, '^ *(\d{4}-\d\d-\d\d) *$', 1), '') AS DATE) AS expense_date,
        trim(category, ' ') AS category,
        array_to_string([
            upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(vendor_name, ' ')), ' ')
        ], ' ') AS vendor_name,
        CASE WHEN isfinite(amount) THEN amount END AS amount,
        raw_uri,
        created,
        source_file,
        landed_at::DATE AS landed_date
    FROM landed_sidecars
    WHERE document_category = 'vendor_invoice'
)
