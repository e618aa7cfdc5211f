WITH revenues AS (
    SELECT nombre_entidad, sum(amount) AS revenue
    FROM sales WHERE isfinite(amount) AND nombre_entidad IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
)
SELECT *, row_number() OVER ranking AS position, revenue / sum(revenue) OVER () AS share,
       sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share
FROM revenues
WINDOW ranking AS (ORDER BY revenue DESC, nombre_entidad)
