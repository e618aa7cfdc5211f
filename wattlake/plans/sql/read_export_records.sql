SELECT * EXCLUDE (is_current) FROM export_records
