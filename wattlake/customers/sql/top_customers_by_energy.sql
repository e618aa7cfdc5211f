SELECT month, tipo_energia,
       (row_number() OVER (PARTITION BY month, tipo_energia
                           ORDER BY sum(amount) DESC, nombre_entidad))::INT AS position,
       nombre_entidad, sum(amount) AS total_amount
FROM sales WHERE isfinite(amount) AND nombre_entidad IS NOT NULL
GROUP BY month, tipo_energia, nombre_entidad
QUALIFY position <= 10
