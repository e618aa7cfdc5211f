SELECT tipo_transaccion, nombre_entidad, count(*) AS row_count, max(load_date) AS last_load,
       max(precio) FILTER (isfinite(precio)) AS max_precio
FROM staged_transacciones GROUP BY ALL
