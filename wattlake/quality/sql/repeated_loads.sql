WITH contents AS (
    SELECT entity, load_date, count(*) AS row_count, list(cells ORDER BY cells) AS content
    FROM (SELECT entity, load_date, [*COLUMNS(* EXCLUDE (load_date))] AS cells FROM raw_rows)
    GROUP BY ALL
)
SELECT entity, load_date, row_count,
       nullif(min(load_date) OVER (PARTITION BY entity, content), load_date) AS same_as
FROM contents
