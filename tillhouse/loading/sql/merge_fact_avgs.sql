WITH changes AS (
    SELECT * EXCLUDE (arrived_at, file_name, line_no), file_name AS source_file
    FROM good_costs
    WHERE fscldt_id <> '' AND sku_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY fscldt_id, sku_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT c.*, (
    SELECT count(*) FROM fact_avgs a WHERE a.fscldt_id = c.fscldt_id AND a.sku_id = c.sku_id
) AS replaced_rows
FROM changes c
UNION ALL
SELECT *, NULL, 0 FROM fact_avgs ANTI JOIN changes USING (fscldt_id, sku_id)
