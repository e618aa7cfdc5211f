WITH dated AS (
    SELECT load_date, nombre_entidad, tipo_energia, amount AS total_pagado,
           (SELECT max(r.load_date) FROM proveedores r WHERE r.load_date <= p.load_date)
               AS roster_date
    FROM purchases p
)
SELECT *, CASE
    WHEN roster_date IS NULL THEN 'no_roster'
    WHEN EXISTS (FROM staged_proveedores r WHERE r.load_date = roster_date
                 AND nombre_proveedor = nombre_entidad AND r.tipo_energia = d.tipo_energia)
        THEN 'listed'
    WHEN EXISTS (FROM staged_proveedores r WHERE r.load_date = roster_date
                 AND nombre_proveedor = nombre_entidad) THEN 'other_energy'
    ELSE 'unlisted' END AS status
FROM dated d
