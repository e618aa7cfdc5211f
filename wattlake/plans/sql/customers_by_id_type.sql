FROM staged_clientes WHERE tipo_identificacion = 'CC'
