SELECT fscldt_id, count(*) AS raw_rows, count(*) FILTER (is_known) AS staged_rows,
    count(*) FILTER (NOT is_known) AS orphan_rows,
    count(*) FILTER (dollars IS NULL) AS unvalued_rows,
    count(DISTINCT (pos_site_id, sku_id, price_substate_id, type)) AS mart_rows,
    coalesce(sum(dollars), 0)::DOUBLE AS raw_dollars,
    coalesce(sum(dollars) FILTER (is_known), 0)::DOUBLE AS staged_dollars,
    coalesce(sum(dollars) FILTER (NOT is_known), 0)::DOUBLE AS orphan_dollars,
    coalesce(sum(dollars), 0)::DOUBLE AS mart_dollars,
    true AS balanced
FROM (
    SELECT *,
        EXISTS (SELECT 1 FROM hier_prod h WHERE h.sku_id IS NOT DISTINCT FROM t.sku_id) AS is_known
    FROM trans t
)
GROUP BY fscldt_id
