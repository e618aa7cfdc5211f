SELECT identificacion AS raw_value, count(*) AS row_count,
       replace(identificacion, '-', '') AS staged_value
FROM clientes GROUP BY ALL
