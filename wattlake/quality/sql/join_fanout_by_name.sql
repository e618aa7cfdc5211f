WITH sold AS (SELECT nombre_entidad AS nombre, count(*) AS sale_rows FROM sales GROUP BY ALL)
SELECT nombre, count(*) AS customer_rows, sale_rows,
       count(DISTINCT nullif(identificacion, '')) AS id_count,
       count(DISTINCT load_date) AS load_count, sale_rows * (count(*) - 1) AS surplus_rows
FROM staged_clientes JOIN sold USING (nombre)
GROUP BY nombre, sale_rows HAVING count(*) > 1
