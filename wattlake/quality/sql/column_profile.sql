WITH commonest AS (
    SELECT entity, column_name, value AS top_value, count(*) AS copies
    FROM raw_cells WHERE value IS NOT NULL
    GROUP BY entity, column_name, value
    QUALIFY row_number() OVER (PARTITION BY entity, column_name ORDER BY copies DESC, value) = 1
)
SELECT entity, column_name, count(load_date) AS row_count,
       count(load_date) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       top_value, coalesce(copies, 0) AS top_count
FROM documented_columns
LEFT JOIN raw_cells USING (entity, column_name)
LEFT JOIN commonest USING (entity, column_name)
WHERE column_name <> 'load_date'
GROUP BY ALL
