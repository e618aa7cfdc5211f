SELECT precio AS raw_value, count(*) AS row_count, any_value(number) AS staged_value
FROM transacciones LEFT JOIN numbers ON spelling = precio GROUP BY ALL
