SELECT sku_id, cal_date AS cost_date, standard::DOUBLE AS standard_cost,
    landed::DOUBLE AS landed_cost
FROM costs
WHERE sku_id <> '' AND cal_date IS NOT NULL AND coalesce(standard, landed) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku_id ORDER BY cal_date DESC, landed DESC NULLS LAST, standard DESC NULLS LAST
) = 1
