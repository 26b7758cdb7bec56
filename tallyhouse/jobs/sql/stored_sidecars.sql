-- Bronze sidecars without the time of the run.
SELECT * EXCLUDE (source_file, landed_at, extra_fields, asset_path, created) FROM landed_sidecars
