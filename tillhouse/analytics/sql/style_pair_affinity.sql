WITH members AS (
    SELECT DISTINCT order_id, styl_id FROM trans
    WHERE type = 'sale' AND order_id <> '' AND styl_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY styl_id) AS baskets FROM members)
SELECT a.styl_id AS style_a, b.styl_id AS style_b, count(*) AS baskets_both,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets)
        AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.styl_id < b.styl_id
GROUP BY a.styl_id, b.styl_id, a.baskets, b.baskets
HAVING count(*) >= 5
