WITH missing AS (
    SELECT sku_id, count(*) FILTER (is_trans) AS trans_rows,
        count(*) FILTER (NOT is_trans) AS cost_rows, min(cal_date) AS first_date
    FROM (
        SELECT sku_id, cal_date, true AS is_trans FROM trans
        UNION ALL SELECT sku_id, cal_date, false FROM costs
    ) ANTI JOIN hier_prod USING (sku_id)
    WHERE sku_id <> ''
    GROUP BY sku_id
)
SELECT m.*, (
    SELECT min(h.sku_id) FROM hier_prod h
    WHERE nullif(ltrim(trim(h.sku_id, ' '), '0'), '') = ltrim(trim(m.sku_id, ' '), '0')
) AS likely_sku_id
FROM missing m
