WITH periods AS (
    SELECT pos_site_id, fiscal_year, fiscal_period, sum(dollars) AS net
    FROM trans WHERE cal_date IS NOT NULL GROUP BY ALL
)
SELECT p.pos_site_id, p.fiscal_year, p.fiscal_period,
    p.net::DOUBLE AS net_dollars, q.net::DOUBLE AS prior_dollars,
    CASE WHEN q.net > 0 THEN (p.net - q.net)::DOUBLE / q.net::DOUBLE END AS growth
FROM periods p
LEFT JOIN periods q ON q.pos_site_id IS NOT DISTINCT FROM p.pos_site_id
    AND q.fiscal_period = p.fiscal_period AND q.fiscal_year = p.fiscal_year - 1
