WITH loaded_costs AS (SELECT * EXCLUDE (arrived_at, file_name, line_no) FROM good_costs),
loaded_products AS (SELECT * EXCLUDE (arrived_at, file_name, line_no) FROM good_products)
SELECT 'fact_trans' AS item, count(*) AS row_count FROM good_trans
UNION ALL SELECT 'fact_avgs', count(*) FROM loaded_costs
UNION ALL SELECT 'hier_prod', count(*) FROM loaded_products
UNION ALL SELECT 'product_tbl', count(*) FROM loaded_products
UNION ALL SELECT 'style_tbl', count(DISTINCT (styl_id, styl_label)) FROM loaded_products
UNION ALL SELECT 'styleclr_tbl', count(DISTINCT (stylclr_id, stylclr_label)) FROM loaded_products
UNION ALL SELECT 'dept_tbl', count(DISTINCT (dept_id, dept_label)) FROM loaded_products
UNION ALL
SELECT 'subcategory_tbl', count(DISTINCT (subcat_id, subcat_label, cat_id)) FROM loaded_products
UNION ALL
SELECT 'category_tbl', count(DISTINCT (cat_id, cat_label, dept_id)) FROM loaded_products
UNION ALL
SELECT 'mview_weekly_sales',
    count(DISTINCT (pos_site_id, sku_id, fscldt_id, price_substate_id, type))
FROM good_trans
UNION ALL
SELECT 'blank_costs', count(*) FROM loaded_costs
WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
UNION ALL
SELECT 'blank_products', count(*) FROM loaded_products
WHERE least(UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) = ''
UNION ALL
SELECT 'duplicate_costs', count(*)
FROM (SELECT 1 FROM loaded_costs QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
UNION ALL
SELECT 'duplicate_products', count(*)
FROM (SELECT 1 FROM loaded_products QUALIFY count(*) OVER (PARTITION BY sku_id) > 1)
UNION ALL
SELECT 'orphan_costs', count(*)
FROM loaded_costs f ANTI JOIN loaded_products h ON f.sku_id IS NOT DISTINCT FROM h.sku_id
