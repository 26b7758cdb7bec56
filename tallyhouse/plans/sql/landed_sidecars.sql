SELECT
    *,
    source_file AS _source_file,
    source_file[:-6] AS raw_uri,
    regexp_replace(source_file, '(_\d{8}_\d{6})?\.json$', '') AS asset_path,
    try_cast(CASE
        WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)? *')
            THEN trim(created_at, ' ') || 'Z'
        WHEN regexp_full_match(created_at, ' *\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d) *')
            THEN trim(created_at, ' ')
    END AS TIMESTAMPTZ) AS created
FROM document_manifests
WHERE ends_with(source_file, '.json')
