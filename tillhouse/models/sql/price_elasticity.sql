WITH weeks AS (
    SELECT cat_id, sku_id, week_start, ln(sum(units)::DOUBLE) AS y,
        ln(sum(dollars)::DOUBLE / sum(units)::DOUBLE) AS x
    FROM trans
    WHERE type = 'sale' AND units > 0 AND dollars > 0
        AND cal_date IS NOT NULL AND cat_id IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT cat_id, sku_id, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM weeks
    WINDOW own AS (PARTITION BY sku_id)
)
SELECT cat_id, count(*) AS observations, count(DISTINCT sku_id) AS skus,
    CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY cat_id
