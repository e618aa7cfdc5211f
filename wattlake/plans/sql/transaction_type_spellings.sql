SELECT tipo_transaccion AS raw_value, count(*) AS row_count,
       lower(tipo_transaccion) AS staged_value
FROM transacciones GROUP BY ALL
