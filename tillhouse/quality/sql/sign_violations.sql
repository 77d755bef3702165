SELECT order_id, line_id, type, units::DOUBLE AS units, dollars::DOUBLE AS dollars,
    coalesce(dollars - if(type = 'return', -abs(dollars), abs(dollars)), 0)::DOUBLE
        AS overstated_dollars
FROM trans
WHERE type = 'return' AND (units > 0 OR dollars > 0)
    OR type IN ('sale', 'exchange') AND (units < 0 OR dollars < 0)
