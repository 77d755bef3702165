SELECT styl_id,
    coalesce(sum(units) FILTER (type <> 'return'), 0)::DOUBLE AS sold_units,
    coalesce(sum(abs(units)) FILTER (type = 'return'), 0)::DOUBLE AS returned_units,
    coalesce(sum(abs(dollars)) FILTER (type = 'return'), 0)::DOUBLE AS refunded_dollars,
    CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate
FROM trans
WHERE type IN ('sale', 'exchange', 'return')
GROUP BY styl_id
