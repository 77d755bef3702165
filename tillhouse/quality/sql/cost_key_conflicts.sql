SELECT fscldt_id, sku_id, count(*) AS copies, count(DISTINCT (standard, landed)) AS versions,
    min(landed)::DOUBLE AS min_landed_cost, max(landed)::DOUBLE AS max_landed_cost
FROM costs
GROUP BY fscldt_id, sku_id
HAVING count(*) > 1
