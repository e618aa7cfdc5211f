SELECT nullif(tipo_transaccion, '') AS tipo_transaccion,
       nullif(nombre_entidad, '') AS nombre_entidad,
       cantidad_comprada, precio, amount AS total_pagado
FROM trades
