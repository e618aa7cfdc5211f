WITH supplied AS (
    SELECT month, tipo_energia, nombre_entidad, sum(cantidad_comprada) AS quantity,
           sum(amount) AS paid
    FROM purchases WHERE is_priced GROUP BY ALL
)
SELECT * EXCLUDE (paid), quantity / sum(quantity) OVER market AS quantity_share,
       paid / quantity AS average_price,
       average_price / (sum(paid) OVER market / sum(quantity) OVER market) AS price_ratio
FROM supplied
WINDOW market AS (PARTITION BY month, tipo_energia)
