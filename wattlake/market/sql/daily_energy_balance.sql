WITH days AS (
    SELECT load_date, tipo_energia,
           sum(if(tipo_transaccion = 'compra', cantidad_comprada, 0)) AS bought,
           sum(if(tipo_transaccion = 'venta', cantidad_comprada, 0)) AS sold
    FROM trades WHERE tipo_transaccion IN ('compra', 'venta') AND isfinite(cantidad_comprada)
    GROUP BY ALL
)
SELECT *, bought - sold AS net,
       sum(bought - sold) OVER (PARTITION BY tipo_energia ORDER BY load_date) AS running_net
FROM days
