WITH daily AS (
    SELECT *, [tipo_identificacion, nombre, ciudad] AS details
    FROM staged_clientes WHERE identificacion <> ''
    QUALIFY row_number() OVER (PARTITION BY identificacion, load_date
                               ORDER BY nombre DESC, ciudad DESC, tipo_identificacion DESC) = 1
), changes AS (
    FROM daily
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY identificacion ORDER BY load_date)
)
SELECT tipo_identificacion, identificacion, nombre, ciudad,
       (row_number() OVER timeline)::INT AS version, load_date AS valid_from,
       lead(load_date) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY identificacion ORDER BY load_date)
