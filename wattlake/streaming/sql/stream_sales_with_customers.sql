SELECT nombre_entidad, tipo_identificacion, identificacion, ciudad, tipo_energia,
       s.load_date AS sale_load_date, c.load_date AS customer_load_date
FROM sales s JOIN staged_clientes c ON nombre = nombre_entidad
