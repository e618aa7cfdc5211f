SELECT entity AS table_name, load_date, 'load_date=' || load_date AS partition_name, row_count,
       load_date = max(load_date) OVER () AS is_new
FROM loads
