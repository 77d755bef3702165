WITH paths AS (
    SELECT sku_id, dept_id, cat_id, subcat_id FROM hier_prod
    WHERE sku_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY sku_id
        ORDER BY dept_id DESC NULLS LAST, cat_id DESC NULLS LAST, subcat_id DESC NULLS LAST
    ) = 1
)
SELECT (3 - bit_count(grouping(p.dept_id, p.cat_id, p.subcat_id)))::INTEGER AS depth,
    p.dept_id, p.cat_id, p.subcat_id, count(*) AS lines,
    sum(units)::DOUBLE AS total_sales_units,
    sum(dollars)::DOUBLE AS total_sales_dollars,
    sum(discount)::DOUBLE AS total_discount_dollars
FROM trans LEFT JOIN paths p USING (sku_id)
GROUP BY ROLLUP (p.dept_id, p.cat_id, p.subcat_id)
