WITH ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(net) OVER by_sales AS so_far,
        sum(net) OVER () AS total
    FROM (SELECT sku_id, sum(dollars) AS net FROM trans WHERE sku_id <> '' GROUP BY ALL)
    WHERE net > 0
    WINDOW by_sales AS (ORDER BY net DESC, sku_id)
)
SELECT sku_id, net::DOUBLE AS net_dollars, sales_rank,
    so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - net) * 100 < total * 80 THEN 'A'
        WHEN (so_far - net) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
