SELECT entity AS table_name, position, column_name,
       CASE WHEN column_name IN ('cantidad_comprada', 'precio') THEN 'float'
            WHEN column_name = 'load_date' THEN 'date' ELSE 'string' END AS data_type,
       column_name = 'load_date' AS is_partition,
       count(*) AS partition_count, sum(row_count)::BIGINT AS row_count
FROM documented_columns JOIN loads USING (entity)
GROUP BY ALL
