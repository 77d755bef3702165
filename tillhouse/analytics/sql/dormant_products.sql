WITH last_sales AS (
    SELECT sku_id, max(cal_date) AS last_sold FROM trans WHERE type = 'sale' GROUP BY sku_id
),
goods AS (
    SELECT sku_id FROM hier_prod WHERE sku_id <> ''
    EXCEPT SELECT sku_id FROM hier_prod WHERE issvc = 1 OR isnfs = 1
)
SELECT sku_id, last_sold,
    ((SELECT max(last_sold) FROM last_sales) - last_sold)::INTEGER AS idle_days
FROM goods LEFT JOIN last_sales USING (sku_id)
WHERE last_sold IS NULL OR last_sold + 91 <= (SELECT max(last_sold) FROM last_sales)
