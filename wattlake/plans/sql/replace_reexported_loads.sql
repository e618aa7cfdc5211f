FROM corrected_transacciones
