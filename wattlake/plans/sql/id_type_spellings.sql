SELECT tipo_identificacion AS raw_value, count(*) AS row_count,
       upper(tipo_identificacion) AS staged_value
FROM clientes GROUP BY ALL
