WITH changes AS (
    SELECT * EXCLUDE (arrived_at, file_name, line_no)
    FROM good_trans
    WHERE order_id <> '' AND line_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM fact_trans ANTI JOIN changes USING (order_id, line_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN fact_trans USING (order_id, line_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN fact_trans USING (order_id, line_id)
