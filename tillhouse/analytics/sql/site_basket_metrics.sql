WITH baskets AS (
    SELECT pos_site_id, order_id, count(*) AS lines, count(DISTINCT nullif(sku_id, '')) AS skus,
        coalesce(sum(dollars), 0) AS worth
    FROM trans WHERE type = 'sale' AND order_id <> '' GROUP BY ALL
)
SELECT pos_site_id, count(*) AS baskets, avg(lines) AS mean_lines, avg(skus) AS mean_skus,
    sum(worth)::DOUBLE / count(*) AS mean_dollars, median(worth::DOUBLE) AS median_dollars
FROM baskets
GROUP BY pos_site_id
