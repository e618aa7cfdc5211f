SELECT date_trunc('month', load_date)::DATE AS month, tipo_transaccion, nombre_entidad,
       count(*) AS row_count, sum(cantidad_comprada * precio) AS total_amount
FROM corrected_transacciones WHERE isfinite(cantidad_comprada * precio)
GROUP BY ALL
