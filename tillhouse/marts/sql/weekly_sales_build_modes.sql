WITH calls (call_no, mode, outcome, has_deliveries) AS (
    VALUES (1, 'if_absent', 'built', false), (2, 'if_absent', 'kept', false),
        (3, 'create', 'refused', false), (4, 'refresh', 'built', true)
)
SELECT call_no, mode, outcome, mart.*
FROM calls, LATERAL (
    SELECT count(DISTINCT (pos_site_id, sku_id, fscldt_id, price_substate_id, type)) AS mart_rows,
        sum(units)::DOUBLE AS total_sales_units,
        sum(dollars)::DOUBLE AS total_sales_dollars,
        sum(discount)::DOUBLE AS total_discount_dollars
    FROM all_trans
    WHERE has_deliveries OR file_name IS NULL
) mart
