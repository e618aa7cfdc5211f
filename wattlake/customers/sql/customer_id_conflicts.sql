SELECT replace(c.identificacion, '-', '') AS identificacion, count(*) AS row_count,
       count(DISTINCT c.identificacion) AS spelling_count, count(DISTINCT nombre) AS name_count,
       count(DISTINCT upper(tipo_identificacion)) AS type_count
FROM clientes c WHERE replace(c.identificacion, '-', '') <> ''
GROUP BY 1 HAVING spelling_count > 1 OR name_count > 1 OR type_count > 1
