WITH files AS (
    SELECT file_name, count(*) FILTER (is_data) AS data_lines, count(reason) AS rejected
    FROM judged_lines WHERE table_name = 'fact_trans' GROUP BY file_name
),
good AS (
    SELECT file_name, order_id = '' OR line_id IS NULL AS is_keyless,
        (sales_units <> '' AND units IS NULL) OR (sales_dollars <> '' AND dollars IS NULL)
            OR (discount_dollars IS NOT NULL AND discount IS NULL) AS has_bad_amount,
        NOT EXISTS (SELECT 1 FROM hier_prod h WHERE h.sku_id = t.sku_id) AS is_orphan
    FROM all_trans t
)
SELECT file_name, data_lines, rejected, count(*) FILTER (is_keyless) AS keyless,
    count(*) FILTER (has_bad_amount) AS bad_amounts, count(*) FILTER (is_orphan) AS orphans,
    rejected + keyless + bad_amounts + orphans = 0 AS passed
FROM files LEFT JOIN good USING (file_name)
GROUP BY file_name, data_lines, rejected
