WITH placed AS (
    SELECT sku_id, stylclr_id, styl_id, subcat_id, cat_id, dept_id FROM hier_prod
    QUALIFY row_number() OVER (
        PARTITION BY sku_id
        ORDER BY stylclr_id DESC, styl_id DESC, subcat_id DESC, cat_id DESC, dept_id DESC
    ) = 1
),
sold AS (SELECT p.* FROM fact_trans t JOIN placed p ON p.sku_id IS NOT DISTINCT FROM t.sku_id),
links (table_name, column_name, refers_to, member_id) AS (
    SELECT 'fact_trans_tbl', 'sku_id', 'product_tbl', sku_id FROM sold
    UNION ALL SELECT 'fact_trans_tbl', 'stylclr_id', 'styleclr_tbl', stylclr_id FROM sold
    UNION ALL SELECT 'fact_trans_tbl', 'styl_id', 'style_tbl', styl_id FROM sold
    UNION ALL SELECT 'fact_trans_tbl', 'subcat_id', 'subcategory_tbl', subcat_id FROM sold
    UNION ALL SELECT 'fact_trans_tbl', 'cat_id', 'category_tbl', cat_id FROM sold
    UNION ALL SELECT 'fact_trans_tbl', 'dept_id', 'dept_tbl', dept_id FROM sold
    UNION ALL SELECT 'fact_avgs_tbl', 'sku_id', 'product_tbl', c.sku_id
        FROM costs c JOIN placed p ON p.sku_id IS NOT DISTINCT FROM c.sku_id
        WHERE (standard IS NOT NULL OR coalesce(average_unit_standardcost, '') = '')
            AND (landed IS NOT NULL OR coalesce(average_unit_landedcost, '') = '')
    UNION ALL SELECT 'product_tbl', 'stylclr_id', 'styleclr_tbl', stylclr_id FROM hier_prod
    UNION ALL SELECT 'product_tbl', 'styl_id', 'style_tbl', styl_id FROM hier_prod
    UNION ALL SELECT 'product_tbl', 'subcat_id', 'subcategory_tbl', subcat_id FROM hier_prod
    UNION ALL SELECT table_name, 'cat_id', 'category_tbl', parent_id
        FROM (SELECT DISTINCT * FROM level_members WHERE table_name = 'subcategory_tbl')
    UNION ALL SELECT table_name, 'dept_id', 'dept_tbl', parent_id
        FROM (SELECT DISTINCT * FROM level_members WHERE table_name = 'category_tbl')
),
members AS (
    SELECT table_name, member_id, count(*) AS matches
    FROM (
        SELECT table_name, member_id FROM (SELECT DISTINCT * FROM level_members)
        UNION ALL SELECT 'product_tbl', sku_id FROM hier_prod
    )
    GROUP BY ALL
)
SELECT l.table_name, column_name, refers_to, count(*) AS row_count,
    count(*) FILTER (matches IS NULL) AS dangling, count(*) FILTER (matches > 1) AS ambiguous
FROM links l
LEFT JOIN members m ON m.table_name = refers_to AND m.member_id IS NOT DISTINCT FROM l.member_id
GROUP BY ALL
