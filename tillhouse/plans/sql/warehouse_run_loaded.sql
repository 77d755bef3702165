SELECT 'fact_trans' AS item, count(*) AS row_count FROM fact_trans
UNION ALL SELECT 'fact_avgs', count(*) FROM fact_avgs
UNION ALL SELECT 'hier_prod', count(*) FROM hier_prod
UNION ALL SELECT 'product_tbl', count(*) FROM hier_prod
UNION ALL SELECT 'style_tbl', count(DISTINCT (styl_id, styl_label)) FROM hier_prod
UNION ALL SELECT 'styleclr_tbl', count(DISTINCT (stylclr_id, stylclr_label)) FROM hier_prod
UNION ALL SELECT 'dept_tbl', count(DISTINCT (dept_id, dept_label)) FROM hier_prod
UNION ALL
SELECT 'subcategory_tbl', count(DISTINCT (subcat_id, subcat_label, cat_id)) FROM hier_prod
UNION ALL
SELECT 'category_tbl', count(DISTINCT (cat_id, cat_label, dept_id)) FROM hier_prod
UNION ALL
SELECT 'mview_weekly_sales',
    count(DISTINCT (pos_site_id, sku_id, fscldt_id, price_substate_id, type))
FROM fact_trans
UNION ALL
SELECT 'blank_costs', count(*) FROM fact_avgs
WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
UNION ALL
SELECT 'blank_products', count(*) FROM hier_prod
WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
UNION ALL
SELECT 'duplicate_costs', count(*)
FROM (SELECT 1 FROM fact_avgs QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
UNION ALL
SELECT 'duplicate_products', count(*)
FROM (SELECT 1 FROM hier_prod QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
UNION ALL
SELECT 'orphan_costs', count(*)
FROM fact_avgs f ANTI JOIN hier_prod h ON f.sku_id IS NOT DISTINCT FROM h.sku_id
