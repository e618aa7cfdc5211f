WITH daily AS (
    FROM staged_clientes
    QUALIFY row_number() OVER (
        PARTITION BY nombre, load_date
        ORDER BY identificacion DESC, ciudad DESC, tipo_identificacion DESC) = 1
)
SELECT s.load_date, nombre_entidad, tipo_identificacion, identificacion, ciudad, tipo_energia,
       amount AS total_pagado, d.load_date AS customer_load_date
FROM sales s ASOF LEFT JOIN daily d ON nombre = nombre_entidad AND s.load_date >= d.load_date
