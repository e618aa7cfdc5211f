WITH known AS (
    SELECT 'customer' AS role, nombre AS nombre_entidad, identificacion, ciudad
    FROM staged_clientes
    QUALIFY row_number() OVER (
        PARTITION BY nombre
        ORDER BY load_date DESC, identificacion DESC NULLS LAST, ciudad DESC NULLS LAST) = 1
    UNION ALL SELECT DISTINCT 'supplier', nombre_proveedor, NULL, NULL FROM proveedores
), facts AS (
    SELECT *, if(tipo_transaccion = 'venta', 'customer', 'supplier') AS role,
           cantidad_comprada * precio AS total_pagado
    FROM corrected_transacciones
    WHERE tipo_transaccion IN ('venta', 'compra') AND isfinite(total_pagado)
)
SELECT load_date, role, nombre_entidad, known.role IS NOT NULL AS is_known, identificacion, ciudad,
       tipo_energia, cantidad_comprada, precio, total_pagado
FROM facts LEFT JOIN known USING (role, nombre_entidad)
