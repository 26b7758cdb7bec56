SELECT source_file, file_path, lower(trim(sha256_checksum, ' ')) = sha256(content) AS checksum_matches
FROM landed_sidecars sidecar
JOIN asset_files asset ON asset_path = file_path
WHERE sidecar.landed_at BETWEEN asset.landed_at - INTERVAL 24 HOUR AND asset.landed_at + INTERVAL 24 HOUR
