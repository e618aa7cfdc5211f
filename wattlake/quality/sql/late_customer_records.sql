WITH records AS (SELECT nombre, min(load_date) AS first_record_date FROM clientes GROUP BY ALL)
SELECT nombre, min(load_date) AS first_sale_date, first_record_date,
       (first_record_date - min(load_date))::INT AS days_late,
       count(*) FILTER (load_date < first_record_date) AS early_sales
FROM sales JOIN records ON nombre = nombre_entidad
GROUP BY nombre, first_record_date HAVING days_late > 0
