SELECT * EXCLUDE (load_date), min(load_date) OVER same_id AS first_load_date,
       max(load_date) OVER same_id AS last_load_date
FROM staged_clientes WHERE identificacion <> ''
WINDOW same_id AS (PARTITION BY identificacion)
QUALIFY row_number() OVER (
    same_id ORDER BY load_date DESC, nombre DESC, ciudad DESC, tipo_identificacion DESC) = 1
