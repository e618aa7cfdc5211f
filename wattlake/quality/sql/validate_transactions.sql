SELECT t.*, concat_ws(',',
           if(lower(tipo_transaccion) IN ('venta', 'compra'), NULL, 'tipo_transaccion'),
           if(replace(nombre_entidad, ' ', '') <> '', NULL, 'nombre_entidad'),
           if(isfinite(q.number), NULL, 'cantidad_comprada'),
           if(isfinite(p.number), NULL, 'precio'),
           if(replace(tipo_energia, ' ', '') <> '', NULL, 'tipo_energia')) AS failed_checks
FROM transacciones t
LEFT JOIN numbers q ON q.spelling = cantidad_comprada
LEFT JOIN numbers p ON p.spelling = precio
WHERE failed_checks <> ''
