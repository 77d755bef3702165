-- Prices that agree to twelve digits count as equal, so that exactly threefold is no outlier.
SELECT order_id, line_id, sku_id, dollars::DOUBLE / units::DOUBLE AS unit_price,
    median(dollars::DOUBLE / units::DOUBLE) OVER (PARTITION BY sku_id) AS median_price
FROM trans
WHERE type = 'sale' AND sku_id <> '' AND units > 0 AND dollars > 0
QUALIFY round(greatest(unit_price / median_price, median_price / unit_price), 12) > 3
