FROM staged_transacciones WHERE tipo_transaccion = 'venta'
