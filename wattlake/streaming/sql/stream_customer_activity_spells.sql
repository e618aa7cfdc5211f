WITH gaps AS (
    SELECT nombre_entidad, load_date, max(load_date) OVER () AS latest,
           load_date - lag(load_date) OVER (PARTITION BY nombre_entidad ORDER BY load_date) AS gap
    FROM sales WHERE nombre_entidad IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY nombre_entidad ORDER BY load_date)
               AS spell
    FROM gaps
)
SELECT nombre_entidad, min(load_date) AS first_date, max(load_date) AS last_date,
       count(*) AS sale_count, latest - last_date > 7 AS has_ended
FROM numbered GROUP BY nombre_entidad, spell, latest
