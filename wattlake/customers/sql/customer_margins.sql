WITH wholesale AS (
    SELECT tipo_energia, load_date, sum(amount) / sum(cantidad_comprada) AS price
    FROM purchases WHERE is_priced GROUP BY ALL
)
SELECT nombre_entidad, count(price) AS costed_sales, count(*) - count(price) AS uncosted_sales,
       coalesce(sum(amount) FILTER (price IS NOT NULL), 0) AS revenue,
       coalesce(sum(cantidad_comprada * price), 0) AS cost, revenue - cost AS margin
FROM sales ASOF LEFT JOIN wholesale USING (tipo_energia, load_date)
WHERE is_priced AND nombre_entidad IS NOT NULL
GROUP BY nombre_entidad
