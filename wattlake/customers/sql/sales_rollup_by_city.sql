WITH latest AS (
    SELECT nombre, ciudad FROM clientes
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY load_date DESC, ciudad DESC) = 1
)
SELECT CASE grouping(ciudad, tipo_energia) WHEN 0 THEN 'city_energy' WHEN 1 THEN 'city'
            WHEN 2 THEN 'energy' ELSE 'total' END AS level,
       ciudad, tipo_energia, count(*) AS sale_count,
       count(DISTINCT nombre_entidad) AS customer_count, sum(amount) AS total_amount
FROM sales LEFT JOIN latest ON nombre = nombre_entidad
WHERE isfinite(amount)
GROUP BY CUBE (ciudad, tipo_energia) HAVING count(*) > 0
