WITH usual AS (
    -- Twice the median, which is exact as a decimal.
    SELECT sku_id, quantile_disc(landed, 0.5) - quantile_disc(-landed, 0.5) AS doubled
    FROM costs WHERE sku_id <> '' AND landed > 0 GROUP BY sku_id
)
SELECT fscldt_id, sku_id, standard::DOUBLE AS standard_cost, landed::DOUBLE AS landed_cost,
    doubled::DOUBLE / 2 AS usual_cost,
    CASE
        WHEN standard <= 0 OR landed <= 0 THEN 'not_positive'
        WHEN landed > 5 * doubled OR 20 * landed < doubled THEN 'far_from_usual'
        WHEN landed < standard THEN 'below_standard'
    END AS finding
FROM costs LEFT JOIN usual USING (sku_id)
WHERE finding IS NOT NULL
