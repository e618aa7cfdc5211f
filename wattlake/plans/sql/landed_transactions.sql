SELECT tipo_transaccion, nombre_entidad, cantidad_comprada, precio, tipo_energia, load_date
FROM export_records WHERE is_current AND entity = 'transacciones'
