SELECT cat_id, fiscal_year,
    (row_number() OVER (PARTITION BY cat_id, fiscal_year ORDER BY net DESC, sku_id))::INTEGER
        AS sales_rank,
    sku_id, net::DOUBLE AS net_dollars
FROM (SELECT cat_id, fiscal_year, sku_id, sum(dollars) AS net FROM trans GROUP BY ALL)
WHERE cat_id IS NOT NULL AND fiscal_year IS NOT NULL AND net IS NOT NULL
QUALIFY sales_rank <= 10
