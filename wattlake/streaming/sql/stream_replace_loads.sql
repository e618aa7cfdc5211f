SELECT load_date,
       (SELECT count(DISTINCT exported_at) FROM transacciones_reexport r
        WHERE r.load_date = t.load_date)::INT AS version_count,
       count(*) AS row_count, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (SELECT *, cantidad_comprada * precio AS amount FROM corrected_transacciones) t
GROUP BY load_date
