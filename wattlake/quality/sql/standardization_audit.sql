WITH ruled AS (
    SELECT *, column_name IN ('cantidad_comprada', 'precio') AS is_float,
           CASE WHEN is_float THEN value
                WHEN column_name = 'tipo_identificacion' THEN upper(value)
                WHEN column_name = 'identificacion' THEN replace(value, '-', '')
                ELSE lower(value) END AS staged
    FROM raw_cells LEFT JOIN numbers ON spelling = value
    WHERE column_name NOT LIKE 'nombre%' AND column_name <> 'ciudad'
)
SELECT entity, load_date, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value <> staged) AS changed_count,
       count(value) FILTER (is_float AND number IS NULL) AS lost_count,
       count(*) FILTER (is_float AND NOT isfinite(number)) AS non_finite_count
FROM ruled GROUP BY ALL
