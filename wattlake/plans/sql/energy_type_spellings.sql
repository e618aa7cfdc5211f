SELECT tipo_energia AS raw_value, count(*) AS row_count, lower(tipo_energia) AS staged_value
FROM raw_rows WHERE entity <> 'clientes' GROUP BY ALL
