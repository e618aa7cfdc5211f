SELECT file_id, line_no, load_date, reason, line_text FROM data_lines WHERE reason IS NOT NULL
