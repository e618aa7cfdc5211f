SELECT load_date, count(*) AS row_count FROM corrected_transacciones GROUP BY ALL
