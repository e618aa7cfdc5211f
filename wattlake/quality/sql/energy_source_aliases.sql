WITH coded AS (
    SELECT nombre_entidad, tipo_energia,
           regexp_replace(translate(tipo_energia, 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g')
               AS folded
    FROM staged_transacciones WHERE folded <> ''
), codes AS (
    SELECT tipo_energia, folded, count(*) AS row_count FROM coded GROUP BY ALL
), main_sources AS (
    SELECT folded, first(tipo_energia ORDER BY row_count DESC, tipo_energia DESC) AS main_source
    FROM codes GROUP BY folded HAVING sum(row_count) / (SELECT count(*) FROM coded) >= 0.01
), habits AS (
    SELECT nombre_entidad, main_source FROM coded JOIN main_sources USING (folded) GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY nombre_entidad ORDER BY count(*) DESC, main_source DESC) = 1
), ballots AS (
    SELECT folded, main_source, count(DISTINCT nombre_entidad) AS n
    FROM coded ANTI JOIN main_sources USING (folded) JOIN habits USING (nombre_entidad)
    GROUP BY ALL
), votes AS (
    SELECT folded, arg_max(main_source, n) AS winner, max(n) / sum(n) AS vote_share
    FROM ballots GROUP BY ALL
)
SELECT tipo_energia, row_count,
       coalesce(main_source, CASE WHEN vote_share > 0.5 THEN winner END) AS source,
       CASE WHEN main_source = tipo_energia THEN 'main' WHEN main_source IS NOT NULL THEN 'spelling'
            WHEN vote_share > 0.5 THEN 'counterparties' ELSE 'unknown' END AS basis,
       vote_share
FROM codes LEFT JOIN main_sources USING (folded) LEFT JOIN votes USING (folded)
