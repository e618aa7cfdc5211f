SELECT tipo_identificacion, identificacion, nombre, ciudad, load_date
FROM export_records
WHERE is_current AND entity = 'clientes' AND load_date = (SELECT max(load_date) FROM files)
