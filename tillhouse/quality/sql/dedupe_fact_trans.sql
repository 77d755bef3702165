SELECT *, count(*) OVER (PARTITION BY order_id, line_id) AS copies
FROM fact_trans
WHERE order_id <> '' AND line_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, line_id
    ORDER BY dt DESC NULLS LAST, type DESC NULLS LAST, pos_site_id DESC NULLS LAST,
        sku_id DESC NULLS LAST, fscldt_id DESC NULLS LAST, price_substate_id DESC NULLS LAST,
        sales_units DESC NULLS LAST, sales_dollars DESC NULLS LAST,
        discount_dollars DESC NULLS LAST, original_order_id DESC NULLS LAST,
        original_line_id DESC NULLS LAST
) = 1
