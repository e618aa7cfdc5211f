WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS table_rows
    FROM data_lines WHERE is_current AND reason IS NULL
), cells AS (
    SELECT *, fields[list_position(names, column_name)] AS value,
           column_name IN ('cantidad_comprada', 'precio') AS is_float
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records)
    WHERE regexp_full_match(column_name, '[a-z0-9_]+') AND column_name <> 'load_date'
)
SELECT entity AS table_name, column_name, if(is_float, 'float', 'string') AS data_type,
       min(load_date) AS first_load_date, table_rows,
       count(*) FILTER (value <> '' AND (NOT is_float OR regexp_full_match(
           value, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *'))) AS filled_rows
FROM cells
GROUP BY ALL
