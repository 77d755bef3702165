WITH members AS (
    SELECT * FROM level_members
    QUALIFY row_number() OVER (
        PARTITION BY table_name, member_id ORDER BY label DESC NULLS LAST, parent_id DESC NULLS LAST
    ) = 1
)
SELECT p.sku_id, p.sku_label, p.stylclr_id, colour.label AS stylclr_label,
    p.styl_id, style.label AS styl_label, p.subcat_id, subcat.label AS subcat_label,
    subcat.parent_id AS cat_id, cat.label AS cat_label,
    cat.parent_id AS dept_id, dept.label AS dept_label, p.issvc, p.isasmbly, p.isnfs
FROM hier_prod p
JOIN members colour
    ON colour.table_name = 'styleclr_tbl' AND colour.member_id IS NOT DISTINCT FROM p.stylclr_id
JOIN members style
    ON style.table_name = 'style_tbl' AND style.member_id IS NOT DISTINCT FROM p.styl_id
JOIN members subcat
    ON subcat.table_name = 'subcategory_tbl' AND subcat.member_id IS NOT DISTINCT FROM p.subcat_id
JOIN members cat
    ON cat.table_name = 'category_tbl' AND cat.member_id IS NOT DISTINCT FROM subcat.parent_id
JOIN members dept
    ON dept.table_name = 'dept_tbl' AND dept.member_id IS NOT DISTINCT FROM cat.parent_id
