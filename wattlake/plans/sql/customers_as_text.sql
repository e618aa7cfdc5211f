SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM staged_clientes
