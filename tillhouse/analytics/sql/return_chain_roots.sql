-- Walks down from the roots. A line that this never reaches leads into a circle.
WITH RECURSIVE keyed AS (SELECT * FROM trans WHERE order_id <> '' AND line_id IS NOT NULL),
links AS (
    SELECT c.order_id, c.line_id, c.target_order, c.target_line
    FROM keyed c SEMI JOIN keyed p ON p.order_id = c.target_order AND p.line_id = c.target_line
    QUALIFY row_number() OVER (
        PARTITION BY c.order_id, c.line_id ORDER BY c.target_order, c.target_line
    ) = 1
),
reached AS (
    SELECT c.order_id, c.line_id, c.target_order AS root_order_id, c.target_line AS root_line_id,
        1 AS depth
    FROM links c ANTI JOIN links p ON p.order_id = c.target_order AND p.line_id = c.target_line
    UNION ALL
    SELECT c.order_id, c.line_id, r.root_order_id, r.root_line_id, r.depth + 1
    FROM links c JOIN reached r ON r.order_id = c.target_order AND r.line_id = c.target_line
)
SELECT order_id, line_id, root_order_id, root_line_id, depth, depth IS NULL AS looped
FROM links LEFT JOIN reached USING (order_id, line_id)
