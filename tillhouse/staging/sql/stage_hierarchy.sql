SELECT 'product_tbl' AS table_name, sku_id AS member_id, sku_label AS label,
    subcat_id AS parent_id, stylclr_id, styl_id, issvc, isasmbly, isnfs
FROM hier_prod
UNION ALL BY NAME
SELECT DISTINCT * FROM level_members
