SELECT entity AS table_name, load_date, 'load_date=' || load_date AS partition_name, row_count
FROM loads
