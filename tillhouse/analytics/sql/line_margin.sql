WITH daily AS (
    SELECT sku_id, cal_date, max(landed) AS cost FROM costs
    WHERE sku_id <> '' AND cal_date IS NOT NULL AND landed IS NOT NULL
    GROUP BY ALL
)
SELECT t.order_id, t.line_id, t.sku_id, t.fscldt_id, d.cal_date AS cost_date,
    d.cost::DOUBLE AS unit_cost,
    (t.dollars - t.units::DECIMAL(19, 4) * d.cost)::DOUBLE AS margin_dollars
FROM trans t ASOF LEFT JOIN daily d ON t.sku_id = d.sku_id AND t.cal_date >= d.cal_date
