WITH states AS (
    SELECT *, [UNPACK(COLUMNS(* EXCLUDE (arrived_at, file_name, line_no))::VARCHAR)] AS state
    FROM good_products
    WHERE sku_id <> ''
),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY sku_id ORDER BY arrived_at, file_name, line_no)
)
SELECT * EXCLUDE (arrived_at, file_name, line_no, state),
    (row_number() OVER in_order)::INTEGER AS version, arrived_at AS valid_from,
    lead(arrived_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY sku_id ORDER BY arrived_at, file_name, line_no)
