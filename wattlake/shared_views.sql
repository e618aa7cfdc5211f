WITH staged_clientes AS (
    SELECT upper(tipo_identificacion) AS tipo_identificacion,
           replace(identificacion, '-', '') AS identificacion, nombre, ciudad, load_date
    FROM clientes
), staged_proveedores AS (
    SELECT nombre_proveedor, lower(tipo_energia) AS tipo_energia, load_date FROM proveedores
), numbers AS (
    SELECT spelling, try_cast(trim(spelling) AS FLOAT) AS number
    FROM (SELECT DISTINCT unnest([cantidad_comprada, precio]) AS spelling
          FROM (FROM transacciones UNION ALL BY NAME FROM transacciones_reexport))
    WHERE regexp_full_match(
        spelling, ' *([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
), staged_versions AS (
    -- Original loads have no exported_at.
    SELECT lower(tipo_transaccion) AS tipo_transaccion, nombre_entidad,
           q.number AS cantidad_comprada, p.number AS precio,
           lower(tipo_energia) AS tipo_energia, load_date, exported_at
    FROM (FROM transacciones UNION ALL BY NAME FROM transacciones_reexport) t
    LEFT JOIN numbers q ON q.spelling = t.cantidad_comprada
    LEFT JOIN numbers p ON p.spelling = t.precio
), staged_transacciones AS (
    SELECT * EXCLUDE (exported_at) FROM staged_versions WHERE exported_at IS NULL
), corrected_transacciones AS (
    SELECT * EXCLUDE (exported_at) FROM staged_versions
    QUALIFY exported_at IS NOT DISTINCT FROM max(exported_at) OVER (PARTITION BY load_date)
), trades AS (
    SELECT *, cantidad_comprada * precio AS amount, date_trunc('month', load_date)::DATE AS month,
           isfinite(cantidad_comprada) AND cantidad_comprada > 0
               AND isfinite(precio) AND precio > 0 AS is_priced
    FROM staged_transacciones
), sales AS (
    FROM trades WHERE tipo_transaccion = 'venta'
), purchases AS (
    FROM trades WHERE tipo_transaccion = 'compra'
), raw_rows AS (
    SELECT 'clientes' AS entity, * FROM clientes
    UNION ALL BY NAME SELECT 'proveedores' AS entity, * FROM proveedores
    UNION ALL BY NAME SELECT 'transacciones' AS entity, * FROM transacciones
), loads AS (
    SELECT entity, load_date, count(*) AS row_count FROM raw_rows GROUP BY ALL
), documented(entity, documented_names) AS (
    VALUES ('clientes', ['tipo_identificacion', 'identificacion', 'nombre', 'ciudad']),
           ('proveedores', ['nombre_proveedor', 'tipo_energia']),
           ('transacciones', ['tipo_transaccion', 'nombre_entidad', 'cantidad_comprada',
                              'precio', 'tipo_energia'])
), documented_columns AS (
    SELECT entity, unnest(documented_names || ['load_date']) AS column_name,
           generate_subscripts(documented_names || ['load_date'], 1)::INT AS position
    FROM documented
), raw_cells AS (
    SELECT entity, load_date, column_name, value
    FROM raw_rows UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (entity, load_date))))
    SEMI JOIN documented_columns USING (entity, column_name)
), routed_files AS (
    SELECT *, run_at::DATE AS load_date,
           NOT contains(file_path, '/') AND ends_with(file_path, '.csv') AS is_csv,
           CASE WHEN is_csv AND regexp_matches(lower(file_path), 'clientes|proveedores|transacciones')
                THEN split_part(file_path, '.', 1) END AS entity,
           'raw/' || entity || '/load_date=' || load_date || '/' || file_path AS raw_key,
           CASE WHEN entity IS NULL THEN 'skipped' WHEN content IS NULL THEN 'failed'
                ELSE 'uploaded' END AS status,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM export_files
), files AS (
    SELECT *, status = 'uploaded' AND row_number() OVER (
               PARTITION BY raw_key, status ORDER BY run_at DESC, file_id DESC) = 1 AS is_current
    FROM routed_files
), file_lines AS (
    -- The fields of a line are null if its quoting is broken.
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
                THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)', 1)]
           END AS fields
    FROM (SELECT file_id, entity, load_date, is_current, unnest(lines) AS line_text,
                 generate_subscripts(lines, 1)::INT AS line_no
          FROM files SEMI JOIN documented USING (entity))
    WHERE line_text <> ''
), data_lines AS (
    SELECT l.*, h.fields AS names,
           CASE WHEN h.fields IS NULL THEN 'bad_header' WHEN l.fields IS NULL THEN 'bad_quotes'
                WHEN len(l.fields) < len(h.fields) THEN 'too_few_fields'
                WHEN len(l.fields) > len(h.fields) THEN 'too_many_fields' END AS reason
    FROM file_lines l JOIN file_lines h ON h.file_id = l.file_id AND h.is_header
    WHERE NOT l.is_header
), export_records AS (
    SELECT file_id, line_no, entity, load_date, is_current,
           nullif(fields[list_position(names, 'tipo_identificacion')], '') AS tipo_identificacion,
           nullif(fields[list_position(names, 'identificacion')], '') AS identificacion,
           nullif(fields[list_position(names, 'nombre')], '') AS nombre,
           nullif(fields[list_position(names, 'ciudad')], '') AS ciudad,
           nullif(fields[list_position(names, 'nombre_proveedor')], '') AS nombre_proveedor,
           nullif(fields[list_position(names, 'tipo_transaccion')], '') AS tipo_transaccion,
           nullif(fields[list_position(names, 'nombre_entidad')], '') AS nombre_entidad,
           nullif(fields[list_position(names, 'cantidad_comprada')], '') AS cantidad_comprada,
           nullif(fields[list_position(names, 'precio')], '') AS precio,
           nullif(fields[list_position(names, 'tipo_energia')], '') AS tipo_energia
    FROM data_lines WHERE reason IS NULL
)
