WITH named AS (
    SELECT 'clientes' AS table_name, load_date, nombre AS name FROM clientes
    UNION ALL SELECT 'proveedores', load_date, nombre_proveedor FROM proveedores
    UNION ALL SELECT 'transacciones', load_date, nombre_entidad FROM corrected_transacciones
)
SELECT table_name, load_date,
       if(table_name = 'transacciones'
          AND load_date IN (SELECT load_date FROM transacciones_reexport), 2, 1) AS crawl_no,
       count(*) AS row_count, count(DISTINCT nullif(name, '')) AS name_count
FROM named
GROUP BY 1, 2, 3
