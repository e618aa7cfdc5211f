WITH compared AS (
    SELECT day::DATE AS day, date_trunc('week', day)::DATE AS week_start
    FROM (SELECT unnest(generate_series(min(load_date) + 7, max(load_date), INTERVAL 1 DAY)) AS day
          FROM transacciones)
), named AS (
    FROM sales WHERE is_priced AND nombre_entidad IS NOT NULL
), this_week AS (
    SELECT week_start, tipo_energia, nombre_entidad,
           sum(cantidad_comprada::DOUBLE) AS quantity, sum(amount::DOUBLE) AS revenue
    FROM named JOIN compared ON load_date = day GROUP BY ALL
), week_before AS (
    SELECT week_start, tipo_energia, nombre_entidad,
           sum(cantidad_comprada::DOUBLE) AS quantity, sum(amount::DOUBLE) AS revenue
    FROM named JOIN compared ON load_date = day - 7 GROUP BY ALL
), bridged AS (
    SELECT coalesce(n.week_start, o.week_start) AS week_start,
           coalesce(n.tipo_energia, o.tipo_energia) AS tipo_energia,
           coalesce(sum(o.revenue), 0) AS previous_revenue,
           coalesce(sum(n.revenue) FILTER (o.revenue IS NULL), 0) AS gained,
           coalesce(-sum(o.revenue) FILTER (n.revenue IS NULL), 0) AS lost,
           coalesce(sum(n.quantity * (o.revenue / o.quantity) - o.revenue), 0) AS volume_effect,
           coalesce(sum(n.revenue - n.quantity * (o.revenue / o.quantity)), 0) AS price_effect,
           coalesce(sum(n.revenue), 0) AS revenue
    FROM this_week n FULL JOIN week_before o
      ON n.week_start = o.week_start AND n.nombre_entidad = o.nombre_entidad
     AND n.tipo_energia IS NOT DISTINCT FROM o.tipo_energia
    GROUP BY 1, 2
)
FROM bridged
JOIN (SELECT week_start, count(*)::INT AS days_covered FROM compared GROUP BY ALL) USING (week_start)
