WITH changes AS (
    SELECT * EXCLUDE (arrived_at, file_name, line_no)
    FROM good_products
    WHERE sku_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY sku_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
),
outdated AS (SELECT * FROM hier_prod EXCEPT SELECT * FROM changes)
SELECT *, CASE
    WHEN sku_id IN (SELECT sku_id FROM outdated) THEN 'updated'
    WHEN sku_id IN (SELECT sku_id FROM hier_prod) THEN 'unchanged'
    ELSE 'inserted'
END AS action
FROM changes
UNION ALL
SELECT *, 'kept' FROM hier_prod ANTI JOIN changes USING (sku_id)
