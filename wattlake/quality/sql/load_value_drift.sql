WITH classed AS (
    SELECT load_date, tipo_transaccion, tipo_energia,
           CASE WHEN isfinite(cantidad_comprada) AND cantidad_comprada > 0
                THEN '2^' || round(log2(cantidad_comprada))::INT
                ELSE 'unusable' END AS cantidad_comprada,
           CASE WHEN isfinite(precio) AND precio > 0 THEN '2^' || round(log2(precio))::INT
                ELSE 'unusable' END AS precio
    FROM staged_transacciones
), counts AS (
    SELECT load_date, column_name, value, count(*) AS n
    FROM classed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
    GROUP BY ALL
), compared AS (
    SELECT c.load_date, c.column_name, c.value, l.row_count, sum(e.n)::BIGINT AS baseline_rows,
           c.n / l.row_count
               - sum(CASE WHEN e.value IS NOT DISTINCT FROM c.value THEN e.n ELSE 0 END) / sum(e.n)
               AS growth
    FROM counts c
    JOIN loads l ON l.entity = 'transacciones' AND l.load_date = c.load_date
    JOIN counts e ON e.column_name = c.column_name AND c.load_date - e.load_date BETWEEN 1 AND 7
    GROUP BY c.load_date, c.column_name, c.value, c.n, l.row_count
)
SELECT load_date, column_name, row_count, baseline_rows, sum(greatest(growth, 0)) AS distance,
       first(value ORDER BY growth DESC, value DESC NULLS LAST) AS grown_value
FROM compared GROUP BY ALL
