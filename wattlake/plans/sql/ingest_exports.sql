SELECT file_id, file_path, load_date, status, entity, raw_key, is_current FROM files WHERE is_csv
