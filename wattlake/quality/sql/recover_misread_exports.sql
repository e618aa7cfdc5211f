WITH filled AS (
    SELECT *, row_number() OVER in_file = 1 AS is_header, first(line_text) OVER in_file AS header
    FROM (SELECT file_id, entity AS filed_under, load_date, unnest(lines) AS line_text,
                 generate_subscripts(lines, 1)::INT AS line_no
          FROM files WHERE is_current)
    WHERE line_text <> ''
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
), separated AS (
    SELECT *, if(contains(header, ';') AND NOT contains(header, ','), ';', ',') AS sep,
           sep || '("([^"]|"")*"|[^"' || sep || ']*)' AS pattern
    FROM filled
), split AS (
    SELECT *, [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(sep || line_text, pattern, 1)] AS fields
    FROM separated WHERE regexp_full_match(sep || line_text, '(' || pattern || ')+')
), headers AS (
    SELECT *, [if(lower(f) = 'tipo_documento', 'tipo_identificacion', lower(f)) FOR f IN fields] AS names
    FROM split WHERE is_header
), misread AS (
    SELECT file_id, entity, names, documented_names
    FROM headers JOIN documented ON list_has_all(names, documented_names)
    QUALIFY count(*) OVER (PARTITION BY file_id) = 1
        AND (sep = ';' OR filed_under <> entity
             OR [fields[list_position(names, n)] FOR n IN documented_names] <> documented_names)
), cells AS (
    SELECT file_id, line_no, entity, load_date,
           map(documented_names,
               [nullif(fields[list_position(names, n)], '') FOR n IN documented_names]) AS cell
    FROM split JOIN misread USING (file_id)
    WHERE NOT is_header AND len(fields) = len(names)
)
SELECT file_id, line_no, entity, load_date, cell['tipo_identificacion'] AS tipo_identificacion,
       cell['identificacion'] AS identificacion, cell['nombre'] AS nombre, cell['ciudad'] AS ciudad,
       cell['nombre_proveedor'] AS nombre_proveedor, cell['tipo_transaccion'] AS tipo_transaccion,
       cell['nombre_entidad'] AS nombre_entidad, cell['cantidad_comprada'] AS cantidad_comprada,
       cell['precio'] AS precio, cell['tipo_energia'] AS tipo_energia
FROM cells
