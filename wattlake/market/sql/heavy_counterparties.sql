SELECT nombre_entidad, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transacciones WHERE nombre_entidad IS NOT NULL
GROUP BY nombre_entidad
QUALIFY estimated_rows >= 0.005 * total_rows
