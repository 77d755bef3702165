SELECT pos_site_id, sku_id, week_start, price_substate_id, type,
    sum(units)::DOUBLE AS total_sales_units,
    sum(dollars)::DOUBLE AS total_sales_dollars,
    sum(discount)::DOUBLE AS total_discount_dollars,
    count(DISTINCT cal_date)::INTEGER AS active_days
FROM trans
GROUP BY ALL
