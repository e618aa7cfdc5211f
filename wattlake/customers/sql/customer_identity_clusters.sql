WITH RECURSIVE aliases AS (
    SELECT DISTINCT identificacion, nullif(nombre, '') AS nombre
    FROM staged_clientes WHERE identificacion <> ''
), reach(identificacion, reached) AS (
    SELECT identificacion, identificacion FROM aliases
    UNION
    SELECT r.identificacion, b.identificacion
    FROM reach r JOIN aliases a ON a.identificacion = r.reached JOIN aliases b USING (nombre)
), members AS (
    SELECT identificacion, min(reached) AS cluster_id FROM reach GROUP BY ALL
), clusters AS (
    SELECT cluster_id, count(DISTINCT identificacion) AS id_count,
           count(DISTINCT nombre) AS name_count
    FROM members JOIN aliases USING (identificacion) GROUP BY ALL
)
FROM members JOIN clusters USING (cluster_id)
