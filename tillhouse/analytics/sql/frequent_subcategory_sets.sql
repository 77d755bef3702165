WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, subcat_id FROM trans
    WHERE type = 'sale' AND order_id <> '' AND subcat_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n FROM members),
holders AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS items FROM members
    UNION ALL
    SELECT order_id, list_append(items, subcat_id)
    FROM holders JOIN members USING (order_id)
    WHERE subcat_id > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, subcat_id)
        >= greatest(10, (SELECT n / 1000 FROM total))
)
SELECT array_to_string(items, '|') AS subcat_ids, len(items)::INTEGER AS set_size,
    count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM holders
WHERE len(items) > 0
GROUP BY items
