WITH folded AS (
    SELECT nombre, regexp_replace(
               translate(lower(nombre), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g') AS folded_name,
           bool_or(is_record) AS is_known, count(*) AS mentions
    FROM (SELECT nombre, true AS is_record FROM clientes
          UNION ALL SELECT nombre_entidad, false FROM sales)
    WHERE nombre IS NOT NULL GROUP BY ALL
)
SELECT s.nombre AS nombre_entidad, s.mentions AS sale_rows, s.folded_name,
       count(c.nombre) AS candidate_count,
       CASE WHEN count(c.nombre) = 1 THEN min(c.nombre) END AS matched_nombre
FROM folded s
LEFT JOIN folded c ON c.is_known AND c.folded_name = s.folded_name AND c.folded_name <> ''
WHERE NOT s.is_known
GROUP BY ALL
