WITH originals AS (
    SELECT order_id AS target_order, line_id AS target_line, min(cal_date) AS original_date,
        list(sku_id) AS skus
    FROM trans WHERE type IN ('sale', 'exchange') GROUP BY order_id, line_id
)
SELECT order_id, line_id, sku_id, original_order_id, original_line_id,
    CASE
        WHEN target_order IS NULL THEN 'no_reference'
        WHEN skus IS NULL THEN 'not_found'
        WHEN len([s FOR s IN skus IF s IS NOT DISTINCT FROM sku_id]) > 0 THEN 'matched'
        ELSE 'other_sku'
    END AS status,
    original_date, (cal_date - original_date)::INTEGER AS days_to_return
FROM trans LEFT JOIN originals USING (target_order, target_line)
WHERE type = 'return'
