WITH bare AS (
    SELECT spelling, trim(regexp_replace(spelling, '^ *\$|kwh *$', '', 'gi')) AS digits
    FROM (SELECT DISTINCT unnest([cantidad_comprada, precio]) AS spelling FROM transacciones)
), lenient AS (
    SELECT spelling,
           CASE WHEN regexp_full_match(digits, '[+-]?(\d+|\d{1,3}(\.\d{3})+),\d{1,2}')
                THEN try_cast(replace(replace(digits, '.', ''), ',', '.') AS FLOAT)
                WHEN regexp_full_match(
                    digits, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN')
                THEN try_cast(digits AS FLOAT) END AS number,
           spelling NOT IN (SELECT spelling FROM numbers) AS is_lost
    FROM bare
)
SELECT load_date, lower(tipo_transaccion) AS tipo_transaccion, nombre_entidad,
       t.cantidad_comprada AS raw_cantidad_comprada, t.precio AS raw_precio,
       q.number AS cantidad_comprada, p.number AS precio, q.number * p.number AS recovered_amount
FROM transacciones t
LEFT JOIN lenient q ON q.spelling = t.cantidad_comprada
LEFT JOIN lenient p ON p.spelling = t.precio
WHERE q.is_lost OR p.is_lost
