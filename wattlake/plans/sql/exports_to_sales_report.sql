WITH landed AS (FROM export_records WHERE is_current)
SELECT sale.nombre_entidad, upper(customer.tipo_identificacion) AS tipo_identificacion,
       replace(customer.identificacion, '-', '') AS identificacion, customer.ciudad,
       lower(sale.tipo_energia) AS tipo_energia
FROM landed sale JOIN landed customer ON customer.nombre = sale.nombre_entidad
WHERE sale.entity = 'transacciones' AND customer.entity = 'clientes'
  AND lower(sale.tipo_transaccion) = 'venta'
