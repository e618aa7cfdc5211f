SELECT nombre_entidad, tipo_identificacion, identificacion, ciudad, tipo_energia,
       s.load_date AS sale_load_date, greatest(s.load_date, c.load_date) AS added_on
FROM sales s JOIN staged_clientes c ON nombre = nombre_entidad
