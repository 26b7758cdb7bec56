SELECT
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    CASE WHEN contains(file_name, '.') THEN string_split(file_name, '.')[-1] END AS file_extension,
    octet_length(content) AS file_size_bytes,
    sha256(content) AS sha256_checksum
FROM asset_files
