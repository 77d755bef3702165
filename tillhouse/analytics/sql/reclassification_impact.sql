WITH loaded AS (
    SELECT sku_id, nullif(max(cat_id), '') AS old_cat_id FROM hier_prod GROUP BY sku_id
),
delivered AS (
    SELECT sku_id, nullif(cat_id, '') AS new_cat_id FROM good_products
    WHERE sku_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY sku_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT old_cat_id, new_cat_id, count(DISTINCT d.sku_id) AS skus, count(t.sku_id) AS lines,
    coalesce(sum(dollars), 0)::DOUBLE AS net_dollars
FROM loaded l
JOIN delivered d ON d.sku_id = l.sku_id
LEFT JOIN trans t ON t.sku_id = l.sku_id
WHERE old_cat_id IS DISTINCT FROM new_cat_id
GROUP BY ALL
