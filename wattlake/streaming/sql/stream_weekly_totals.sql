SELECT date_trunc('week', load_date)::DATE AS week_start, tipo_transaccion, tipo_energia,
       count(*) AS row_count, count(*) FILTER (isfinite(amount)) AS priced_count,
       coalesce(sum(cantidad_comprada) FILTER (isfinite(amount)), 0) AS quantity,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM trades GROUP BY ALL
