SELECT pos_site_id, sku_id, fscldt_id, price_substate_id, type,
    sum(units)::DOUBLE AS total_sales_units,
    sum(dollars)::DOUBLE AS total_sales_dollars,
    sum(discount)::DOUBLE AS total_discount_dollars
FROM trans
GROUP BY ALL
