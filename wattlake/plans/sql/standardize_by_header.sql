WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS position,
           nullif(unnest(names), '') AS column_name, nullif(unnest(fields), '') AS value
    FROM data_lines WHERE reason IS NULL
)
SELECT file_id, line_no, position, column_name,
       CASE WHEN column_name = 'tipo_documento' THEN upper(value)
            WHEN column_name = 'identificacion' THEN replace(value, '-', '')
            WHEN column_name IN ('tipo_energia', 'tipo_transaccion') THEN lower(value)
            WHEN column_name IN ('cantidad_comprada', 'precio') THEN NULL
            ELSE value END AS text_value,
       CASE WHEN column_name IN ('cantidad_comprada', 'precio') AND regexp_full_match(
                     value, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
            THEN try_cast(trim(value) AS FLOAT) END AS float_value
FROM cells
