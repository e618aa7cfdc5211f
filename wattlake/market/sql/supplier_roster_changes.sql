WITH steps AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load_date
    FROM loads WHERE entity = 'proveedores' QUALIFY previous_load_date IS NOT NULL
), offers AS (
    SELECT nombre_proveedor, tipo_energia, load_date AS day
    FROM staged_proveedores WHERE nombre_proveedor IS NOT NULL
), later AS (
    SELECT * EXCLUDE (day) FROM steps JOIN offers ON day = load_date
), earlier AS (
    SELECT * EXCLUDE (day) FROM steps JOIN offers ON day = previous_load_date
)
SELECT load_date, nombre_proveedor, tipo_energia, change_type, previous_load_date
FROM (SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
      UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later))
