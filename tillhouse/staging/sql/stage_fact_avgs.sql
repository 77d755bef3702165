SELECT fscldt_id, sku_id, standard::DOUBLE AS standard_cost, landed::DOUBLE AS landed_cost,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM hier_prod h WHERE h.sku_id IS NOT DISTINCT FROM c.sku_id)
            THEN 'orphan'
        WHEN average_unit_standardcost <> '' AND standard IS NULL THEN 'bad_type'
        WHEN average_unit_landedcost <> '' AND landed IS NULL THEN 'bad_type'
        ELSE 'staged'
    END AS outcome
FROM costs c
