SELECT nombre_entidad, tipo_identificacion, identificacion, ciudad, tipo_energia
FROM sales JOIN staged_clientes ON nombre = nombre_entidad
