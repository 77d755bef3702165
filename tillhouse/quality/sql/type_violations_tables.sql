SELECT 'fact_trans' AS table_name, 'sales_units' AS column_name,
    order_id, line_id, fscldt_id, sku_id, sales_units AS raw_value
FROM trans WHERE sales_units <> '' AND units IS NULL
UNION ALL
SELECT 'fact_trans', 'sales_dollars', order_id, line_id, fscldt_id, sku_id, sales_dollars
FROM trans WHERE sales_dollars <> '' AND dollars IS NULL
UNION ALL
SELECT 'fact_trans', 'discount_dollars', order_id, line_id, fscldt_id, sku_id, NULL
FROM trans WHERE discount_dollars IS NOT NULL AND discount IS NULL
UNION ALL
SELECT 'fact_avgs', 'average_unit_standardcost', NULL, NULL, fscldt_id, sku_id,
    average_unit_standardcost
FROM costs WHERE average_unit_standardcost <> '' AND standard IS NULL
UNION ALL
SELECT 'fact_avgs', 'average_unit_landedcost', NULL, NULL, fscldt_id, sku_id,
    average_unit_landedcost
FROM costs WHERE average_unit_landedcost <> '' AND landed IS NULL
