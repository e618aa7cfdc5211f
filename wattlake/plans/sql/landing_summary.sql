SELECT load_date, status, count(*) AS file_count, count(*) FILTER (is_current) AS current_count
FROM files WHERE is_csv
GROUP BY ALL
