SELECT 'clientes' AS entity, * FROM staged_clientes
UNION ALL BY NAME SELECT 'proveedores' AS entity, * FROM staged_proveedores
UNION ALL BY NAME SELECT 'transacciones' AS entity, * FROM staged_transacciones
