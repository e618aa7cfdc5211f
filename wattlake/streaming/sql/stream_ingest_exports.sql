SELECT raw_key, file_id, strlen(content) AS byte_count, sha256(content) AS sha256
FROM files WHERE is_current
