WITH loaded AS (SELECT * FROM all_trans WHERE file_name IS NULL),
changes AS (
    SELECT * FROM all_trans
    WHERE file_name IS NOT NULL AND order_id <> '' AND line_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
),
touched AS (
    SELECT fscldt_id FROM changes
    UNION SELECT fscldt_id FROM loaded SEMI JOIN changes USING (order_id, line_id)
),
corrected AS (
    SELECT * FROM changes
    UNION ALL SELECT * FROM loaded ANTI JOIN changes USING (order_id, line_id)
)
SELECT pos_site_id, sku_id, fscldt_id, price_substate_id, type,
    sum(units)::DOUBLE AS total_sales_units,
    sum(dollars)::DOUBLE AS total_sales_dollars,
    sum(discount)::DOUBLE AS total_discount_dollars
FROM corrected c SEMI JOIN touched t ON c.fscldt_id IS NOT DISTINCT FROM t.fscldt_id
GROUP BY ALL
