WITH totals AS (
    SELECT sku_id, cat_id, fiscal_year, fiscal_period, sum(units) AS q, sum(dollars) AS d
    FROM trans
    WHERE type = 'sale' AND sku_id <> '' AND units > 0 AND dollars > 0 AND cal_date IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM totals),
compared AS (
    SELECT fiscal_year, fiscal_period FROM totals
    INTERSECT SELECT fiscal_year, fiscal_period FROM earlier
),
pairs AS (
    SELECT coalesce(a.cat_id, b.cat_id) AS cat_id, fiscal_year, fiscal_period,
        a.q::DOUBLE AS q0, a.d::DOUBLE AS d0, b.q::DOUBLE AS q1, b.d::DOUBLE AS d1,
        a.q IS NOT NULL AND b.q IS NOT NULL AS in_both
    FROM earlier a FULL JOIN totals b USING (sku_id, fiscal_year, fiscal_period)
)
SELECT cat_id, fiscal_year, fiscal_period,
    coalesce(sum(d0), 0) AS prior_dollars,
    coalesce(sum(d0) FILTER (in_both), 0) AS after_lost,
    coalesce(after_lost * sum(q1) FILTER (in_both) / sum(q0) FILTER (in_both), 0) AS after_volume,
    coalesce(sum(q1 * d0 / q0), 0) AS after_mix,
    coalesce(sum(d1) FILTER (in_both), 0) AS after_price,
    coalesce(sum(d1), 0) AS dollars
FROM pairs JOIN compared USING (fiscal_year, fiscal_period)
GROUP BY cat_id, fiscal_year, fiscal_period
