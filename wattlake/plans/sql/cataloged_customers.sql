FROM staged_clientes
