SELECT nullif(COLUMNS(* EXCLUDE (load_date)), ''), load_date FROM clientes
