WITH totals AS (
    SELECT nombre_entidad, month, count(*) AS sale_count, sum(cantidad_comprada) AS quantity,
           sum(amount) AS total_amount
    FROM sales WHERE isfinite(amount) AND nombre_entidad IS NOT NULL GROUP BY ALL
), latest AS (
    FROM staged_clientes
    QUALIFY row_number() OVER (
        PARTITION BY nombre ORDER BY load_date DESC, identificacion DESC, ciudad DESC) = 1
)
SELECT t.nombre_entidad, t.month, identificacion, ciudad, t.sale_count, t.quantity,
       t.total_amount, p.total_amount AS previous_amount
FROM totals t
LEFT JOIN totals p ON p.nombre_entidad = t.nombre_entidad AND p.month + INTERVAL 1 MONTH = t.month
LEFT JOIN latest ON nombre = t.nombre_entidad
