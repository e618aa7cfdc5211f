WITH dated AS (
    SELECT nombre_entidad, date_trunc('week', load_date)::DATE AS week,
           min(week) OVER (PARTITION BY nombre_entidad) AS cohort_week
    FROM sales WHERE nombre_entidad IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT nombre_entidad) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT nombre_entidad) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
