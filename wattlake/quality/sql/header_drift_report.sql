WITH headers AS (
    SELECT entity, load_date, line_text AS header, coalesce(fields, []) AS names,
           count(*) AS file_count
    FROM file_lines WHERE is_header GROUP BY ALL
), compared AS (
    SELECT *, [list_position(names, d) FOR d IN documented_names IF d IN names] AS places
    FROM headers JOIN documented USING (entity)
)
SELECT entity, load_date, header, file_count,
       coalesce(array_to_string([d FOR d IN documented_names IF d NOT IN names], '|'), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN documented_names], '|'), '')
           AS extra_columns,
       places <> list_sort(places) AS is_reordered
FROM compared
