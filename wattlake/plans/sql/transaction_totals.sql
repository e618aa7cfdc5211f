SELECT * EXCLUDE (tipo_energia, load_date), cantidad_comprada * precio AS total_pagado
FROM staged_transacciones
