WITH pairs AS (
    SELECT DISTINCT regexp_replace(trim(lower(sku_label), ' '), ' +', ' ', 'g') AS label_key, sku_id
    FROM hier_prod
    WHERE sku_id <> '' AND label_key <> ''
)
SELECT *, count(*) OVER (PARTITION BY label_key) AS sku_count,
    min(sku_id) OVER (PARTITION BY label_key) AS first_sku_id
FROM pairs
QUALIFY sku_count > 1
