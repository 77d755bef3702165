WITH counts (table_name, check_name, violations) AS (
    SELECT 'fact_trans', 'not_null', count(*) FROM fact_trans
    WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
    UNION ALL
    SELECT 'fact_avgs', 'not_null', count(*) FROM fact_avgs
    WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
    UNION ALL
    SELECT 'hier_prod', 'not_null', count(*) FROM hier_prod
    WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
    UNION ALL
    SELECT 'fact_avgs', 'unique_sku', count(*)
    FROM (SELECT 1 FROM fact_avgs QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
    UNION ALL
    SELECT 'hier_prod', 'unique_sku', count(*)
    FROM (SELECT 1 FROM hier_prod QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
    UNION ALL
    SELECT 'fact_avgs', 'unique_grain', count(*)
    FROM (SELECT 1 FROM fact_avgs QUALIFY count(*) OVER (PARTITION BY fscldt_id, sku_id) > 1)
    UNION ALL
    SELECT 'fact_trans', 'unique_grain', count(*)
    FROM (SELECT 1 FROM fact_trans QUALIFY count(*) OVER (PARTITION BY order_id, line_id) > 1)
    UNION ALL
    SELECT 'fact_avgs', 'foreign_key', count(*)
    FROM fact_avgs f ANTI JOIN hier_prod h ON f.sku_id IS NOT DISTINCT FROM h.sku_id
    UNION ALL
    SELECT 'fact_trans', 'foreign_key', count(*)
    FROM fact_trans f ANTI JOIN hier_prod h ON f.sku_id IS NOT DISTINCT FROM h.sku_id
    UNION ALL
    SELECT 'fact_avgs', 'data_type', count(*) FROM costs
    WHERE (average_unit_standardcost <> '' AND standard IS NULL)
        OR (average_unit_landedcost <> '' AND landed IS NULL)
    UNION ALL
    SELECT 'fact_trans', 'data_type', count(*) FROM trans
    WHERE (sales_units <> '' AND units IS NULL) OR (sales_dollars <> '' AND dollars IS NULL)
        OR (discount_dollars IS NOT NULL AND discount IS NULL)
)
SELECT *, violations = 0 AS passed FROM counts
