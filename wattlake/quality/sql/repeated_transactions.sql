SELECT * EXCLUDE (load_date), count(*) AS copies, count(DISTINCT load_date) AS load_count,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM staged_transacciones
GROUP BY ALL HAVING copies > 1
