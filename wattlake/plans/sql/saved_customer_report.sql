SELECT nullif(COLUMNS(* EXCLUDE (load_date)), ''), load_date
FROM staged_clientes WHERE tipo_identificacion = 'CC'
