-- Common table expressions that are put before every definition.

-- Delivered lines of all feeds. The reason is null for a line that is good or skipped.
split_lines AS NOT MATERIALIZED (
    SELECT *, string_split(line_text, '|') AS f, line_no > 1 AND line_text <> '' AS is_data
    FROM (
        SELECT 'fact_trans' AS table_name, 13 AS width, [2] AS ints, [11] AS doubles, *
        FROM trans_file_lines
        UNION ALL
        SELECT 'fact_avgs', 4, [], [], * FROM avgs_file_lines
        UNION ALL
        SELECT 'hier_prod', 15, [13, 14, 15], [], * FROM hier_file_lines
    )
),
judged_lines AS NOT MATERIALIZED (
    SELECT *, CASE
        WHEN NOT is_data THEN NULL
        WHEN len(f) <> width THEN 'width'
        WHEN len([x FOR x IN list_select(f, ints) IF x <> '' AND NOT (
            regexp_full_match(x, ' *[+-]?[0-9]+ *') AND try_cast(x AS INTEGER) IS NOT NULL
        )]) > 0 THEN 'type'
        WHEN len([x FOR x IN list_select(f, doubles) IF x <> '' AND NOT regexp_full_match(
            lower(x), ' *(nan|[+-]?(infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)) *'
        )]) > 0 THEN 'type'
    END AS reason
    FROM split_lines
),
good_lines AS NOT MATERIALIZED (SELECT * FROM judged_lines WHERE is_data AND reason IS NULL),
good_trans AS NOT MATERIALIZED (
    SELECT arrived_at, file_name, line_no,
        f[1] AS order_id, try_cast(f[2] AS INTEGER) AS line_id, f[3] AS type, f[4] AS dt,
        f[5] AS pos_site_id, f[6] AS sku_id, f[7] AS fscldt_id, f[8] AS price_substate_id,
        f[9] AS sales_units, f[10] AS sales_dollars, try_cast(f[11] AS DOUBLE) AS discount_dollars,
        f[12] AS original_order_id, f[13] AS original_line_id
    FROM good_lines WHERE table_name = 'fact_trans'
),
good_costs AS NOT MATERIALIZED (
    SELECT arrived_at, file_name, line_no, f[1] AS fscldt_id, f[2] AS sku_id,
        f[3] AS average_unit_standardcost, f[4] AS average_unit_landedcost
    FROM good_lines WHERE table_name = 'fact_avgs'
),
good_products AS NOT MATERIALIZED (
    SELECT arrived_at, file_name, line_no,
        f[1] AS sku_id, f[2] AS sku_label, f[3] AS stylclr_id, f[4] AS stylclr_label,
        f[5] AS styl_id, f[6] AS styl_label, f[7] AS subcat_id, f[8] AS subcat_label,
        f[9] AS cat_id, f[10] AS cat_label, f[11] AS dept_id, f[12] AS dept_label,
        try_cast(f[13] AS INTEGER) AS issvc, try_cast(f[14] AS INTEGER) AS isasmbly,
        try_cast(f[15] AS INTEGER) AS isnfs
    FROM good_lines WHERE table_name = 'hier_prod'
),

-- Loaded and delivered transactions (the latter have a file_name), with amounts as decimals.
all_trans AS NOT MATERIALIZED (
    SELECT * EXCLUDE (text_units, text_dollars, text_discount),
        CASE WHEN regexp_full_match(
            COLUMNS('^text_(.*)'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN try_cast(trim(COLUMNS('^text_(.*)')) AS DECIMAL(18, 4)) END AS "\1"
    FROM (
        SELECT *, sales_units AS text_units, sales_dollars AS text_dollars,
            discount_dollars::VARCHAR AS text_discount
        FROM (SELECT * FROM fact_trans UNION ALL BY NAME SELECT * FROM good_trans)
    )
),

-- The greatest non-blank id that each product has at each level.
product_levels AS NOT MATERIALIZED (
    SELECT sku_id, max(nullif(styl_id, '')) AS styl_id, max(nullif(subcat_id, '')) AS subcat_id,
        max(nullif(cat_id, '')) AS cat_id, max(nullif(dept_id, '')) AS dept_id
    FROM hier_prod WHERE sku_id <> '' GROUP BY sku_id
),

-- Each loaded transaction with its amounts, day, product levels and the line that it points at.
trans AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN original_order_id <> '' AND regexp_full_match(original_line_id, '[0-9]{1,9}')
            THEN try_cast(original_line_id AS INTEGER) END AS target_line,
        CASE WHEN target_line IS NOT NULL THEN original_order_id END AS target_order
    FROM all_trans
    LEFT JOIN fiscal_calendar USING (fscldt_id)
    LEFT JOIN product_levels USING (sku_id)
    WHERE file_name IS NULL
),

-- Each loaded cost row with its amounts and day.
costs AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(
            COLUMNS('^average_unit_(.*)cost'),
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN try_cast(trim(COLUMNS('^average_unit_(.*)cost')) AS DECIMAL(18, 4)) END AS "\1"
    FROM fact_avgs LEFT JOIN fiscal_calendar USING (fscldt_id)
),

-- What each hierarchy row says about each of the five levels above the product.
level_members AS NOT MATERIALIZED (
    SELECT 'style_tbl' AS table_name, styl_id AS member_id, styl_label AS label,
        NULL::VARCHAR AS parent_id
    FROM hier_prod
    UNION ALL SELECT 'styleclr_tbl', stylclr_id, stylclr_label, NULL FROM hier_prod
    UNION ALL SELECT 'subcategory_tbl', subcat_id, subcat_label, cat_id FROM hier_prod
    UNION ALL SELECT 'category_tbl', cat_id, cat_label, dept_id FROM hier_prod
    UNION ALL SELECT 'dept_tbl', dept_id, dept_label, NULL FROM hier_prod
)
