SELECT
    file_path,
    count(source_file) OVER (PARTITION BY file_path) AS sidecars,
    source_file AS sidecar_file,
    CASE
        WHEN source_file IS NULL THEN 'no_sidecar'
        WHEN file_size_bytes <> octet_length(content) THEN 'size_mismatch'
        WHEN lower(trim(sha256_checksum, ' ')) <> sha256(content) THEN 'checksum_mismatch'
        WHEN sha256_checksum IS NULL THEN 'unverified'
        ELSE 'ok'
    END AS verdict
FROM asset_files
LEFT JOIN landed_sidecars sidecar ON asset_path = file_path
QUALIFY 1 = row_number() OVER (PARTITION BY file_path ORDER BY sidecar.landed_at DESC, source_file DESC)
