WITH days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS day
    FROM loads
), calendar AS (
    SELECT unnest(['clientes', 'proveedores', 'transacciones']) AS entity, day FROM days
)
SELECT c.entity, day AS load_date, coalesce(own.row_count, 0) AS row_count,
       own.row_count IS NULL AS is_missing, earlier.load_date AS previous_load_date,
       coalesce(own.row_count, 0) / earlier.row_count AS volume_ratio
FROM calendar c
LEFT JOIN loads own ON own.entity = c.entity AND own.load_date = day
ASOF LEFT JOIN loads earlier ON earlier.entity = c.entity AND day > earlier.load_date
