SELECT coalesce(t.tipo_transaccion, '') AS tipo_transaccion,
       coalesce(t.nombre_entidad, '') AS nombre_entidad,
       count(*)::VARCHAR AS row_count, max(load_date)::VARCHAR AS last_load,
       coalesce((max(precio) FILTER (isfinite(precio)))::VARCHAR, '') AS max_precio
FROM staged_transacciones t
GROUP BY t.tipo_transaccion, t.nombre_entidad
