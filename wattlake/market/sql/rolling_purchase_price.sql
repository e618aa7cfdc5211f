WITH days AS (
    SELECT tipo_energia, load_date, sum(amount) AS paid, sum(cantidad_comprada) AS quantity
    FROM purchases WHERE is_priced GROUP BY ALL
)
SELECT d.tipo_energia, d.load_date, d.paid / d.quantity AS day_price,
       count(*)::INT AS window_days, sum(w.paid) / sum(w.quantity) AS window_price,
       stddev_samp(w.paid / w.quantity) AS volatility
FROM days d
JOIN days w ON w.tipo_energia IS NOT DISTINCT FROM d.tipo_energia
           AND w.load_date BETWEEN d.load_date - 6 AND d.load_date
GROUP BY ALL
