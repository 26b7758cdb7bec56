SELECT
    * EXCLUDE (logs),
    try_cast(CASE
        WHEN regexp_full_match(extracted_at, ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)? *')
            THEN trim(extracted_at, ' ') || 'Z'
        WHEN regexp_full_match(extracted_at, ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d) *')
            THEN trim(extracted_at, ' ')
    END AS TIMESTAMPTZ) AS extracted,
    CASE WHEN json_valid(logs) THEN
        CASE WHEN json_type(logs) = 'ARRAY' THEN json_extract(logs, '$[*]') END
    END AS entries
FROM time_exports
