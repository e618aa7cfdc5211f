WITH known AS (
    SELECT *, EXISTS (FROM clientes WHERE nombre = nombre_entidad) AS is_customer,
           EXISTS (FROM proveedores WHERE nombre_proveedor = nombre_entidad) AS is_supplier
    FROM trades
)
SELECT tipo_transaccion, nombre_entidad, count(*) AS row_count,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       max(load_date) AS last_load_date,
       if(tipo_transaccion = 'venta', is_supplier, is_customer) AS in_other_table
FROM known
WHERE (tipo_transaccion = 'venta' AND NOT is_customer)
   OR (tipo_transaccion = 'compra' AND NOT is_supplier)
GROUP BY ALL
