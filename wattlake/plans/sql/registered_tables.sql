SELECT entity AS table_name, count(*) AS row_count,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM raw_rows GROUP BY ALL
