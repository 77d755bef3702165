WITH sold AS (
    SELECT order_id, line_id, sum(units) AS units FROM trans
    WHERE type IN ('sale', 'exchange') GROUP BY order_id, line_id
),
returned AS (
    SELECT target_order, target_line, sum(abs(units)) AS units, count(*) AS lines FROM trans
    WHERE type = 'return' GROUP BY target_order, target_line
)
SELECT s.order_id, s.line_id, s.units::DOUBLE AS sold_units, r.units::DOUBLE AS returned_units,
    r.lines AS return_lines
FROM sold s JOIN returned r ON r.target_order = s.order_id AND r.target_line = s.line_id
WHERE r.units > s.units
