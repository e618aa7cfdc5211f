SELECT file_id, file_path, load_date, entity, raw_key FROM files WHERE is_csv
