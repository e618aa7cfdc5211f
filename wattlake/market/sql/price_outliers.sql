WITH centred AS (
    SELECT load_date, tipo_transaccion, tipo_energia, nombre_entidad, precio,
           median(precio::DOUBLE) OVER (PARTITION BY load_date, tipo_transaccion, tipo_energia)
               AS median_price
    FROM trades WHERE isfinite(precio)
)
SELECT *, median(abs(precio - median_price)) OVER (
              PARTITION BY load_date, tipo_transaccion, tipo_energia) AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(precio - median_price) > 6 * median_deviation
