WITH products AS (
    SELECT * FROM hier_prod
    QUALIFY row_number() OVER (
        PARTITION BY sku_id
        ORDER BY stylclr_id DESC NULLS LAST, styl_id DESC NULLS LAST, subcat_id DESC NULLS LAST,
            cat_id DESC NULLS LAST, dept_id DESC NULLS LAST
    ) = 1
)
SELECT f.*, p.stylclr_id, p.styl_id, p.subcat_id, p.cat_id, p.dept_id
FROM fact_trans f JOIN products p ON f.sku_id IS NOT DISTINCT FROM p.sku_id
