SELECT load_date, 1::BIGINT AS files, row_count FROM loads WHERE entity = 'clientes'
