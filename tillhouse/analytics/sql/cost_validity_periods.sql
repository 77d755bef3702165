WITH daily AS (
    SELECT sku_id, cal_date, max(landed) AS cost FROM costs
    WHERE sku_id <> '' AND cal_date IS NOT NULL AND landed IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY cal_date)
        - row_number() OVER (PARTITION BY sku_id, cost ORDER BY cal_date) AS run
    FROM daily
),
periods AS (
    SELECT sku_id, cost, run, min(cal_date) AS valid_from, count(*)::INTEGER AS observed_days
    FROM runs GROUP BY ALL
)
SELECT sku_id, valid_from, lead(valid_from) OVER in_order AS valid_to,
    cost::DOUBLE AS landed_cost, observed_days,
    cost::DOUBLE / nullif(lag(cost) OVER in_order, 0)::DOUBLE AS change_ratio
FROM periods
WINDOW in_order AS (PARTITION BY sku_id ORDER BY valid_from)
