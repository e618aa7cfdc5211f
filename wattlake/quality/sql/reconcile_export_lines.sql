WITH sound AS (SELECT file_id, count(*) AS sound_lines FROM export_records GROUP BY ALL)
SELECT load_date,
       CASE WHEN NOT is_csv THEN 'ignored' WHEN status <> 'uploaded' THEN status
            WHEN NOT is_current THEN 'replaced'
            WHEN entity NOT IN ('clientes', 'proveedores', 'transacciones') THEN 'unstaged'
            ELSE 'staged' END AS outcome,
       count(*) AS file_count,
       sum(greatest(len([l FOR l IN lines IF l <> '']) - 1, 0))::BIGINT AS data_lines,
       coalesce(sum(sound_lines) FILTER (is_current), 0)::BIGINT AS staged_lines
FROM files LEFT JOIN sound USING (file_id)
GROUP BY ALL
