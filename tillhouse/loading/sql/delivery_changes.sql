-- Rows are compared as lists of text, in which null is ''.
-- A line's first three cells are its origin.
WITH stored (table_name, key, cells) AS (
    SELECT 'fact_trans', [order_id, line_id::VARCHAR], [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))]
    FROM fact_trans
    UNION ALL
    SELECT 'fact_avgs', [fscldt_id, sku_id], [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))]
    FROM fact_avgs
    UNION ALL
    SELECT 'hier_prod', [sku_id], [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))] FROM hier_prod
),
delivered (table_name, file_name, key, cells) AS (
    SELECT 'fact_trans', file_name, [order_id, line_id::VARCHAR],
        [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))]
    FROM good_trans WHERE order_id <> '' AND line_id IS NOT NULL
    UNION ALL
    SELECT 'fact_avgs', file_name, [fscldt_id, sku_id],
        [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))]
    FROM good_costs WHERE fscldt_id <> '' AND sku_id <> ''
    UNION ALL
    SELECT 'hier_prod', file_name, [sku_id], [UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))]
    FROM good_products WHERE sku_id <> ''
),
judged AS (
    SELECT table_name, file_name, k.key IS NOT NULL AS is_known, s.cells IS NOT NULL AS is_repeat
    FROM (SELECT * REPLACE (cells[4:] AS cells) FROM delivered)
    LEFT JOIN (SELECT DISTINCT table_name, key FROM stored) k USING (table_name, key)
    LEFT JOIN (SELECT DISTINCT table_name, cells FROM stored) s USING (table_name, cells)
)
SELECT table_name, file_name, count(*) FILTER (NOT is_known) AS new_lines,
    count(*) FILTER (is_repeat) AS repeats,
    count(*) FILTER (is_known AND NOT is_repeat) AS corrections
FROM judged GROUP BY ALL
