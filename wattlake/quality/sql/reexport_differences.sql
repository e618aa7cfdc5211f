SELECT load_date, tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM (SELECT *, false AS is_new FROM staged_transacciones
      UNION ALL SELECT *, true FROM corrected_transacciones)
GROUP BY ALL
HAVING old_count <> new_count
