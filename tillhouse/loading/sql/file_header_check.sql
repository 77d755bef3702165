WITH expected (table_name, header) AS (
    VALUES
        ('fact_trans', 'order_id|line_id|type|dt|pos_site_id|sku_id|fscldt_id|price_substate_id|'
            || 'sales_units|sales_dollars|discount_dollars|original_order_id|original_line_id'),
        ('fact_avgs', 'fscldt_id|sku_id|average_unit_standardcost|average_unit_landedcost'),
        ('hier_prod', 'sku_id|sku_label|stylclr_id|stylclr_label|styl_id|styl_label|subcat_id|'
            || 'subcat_label|cat_id|cat_label|dept_id|dept_label|issvc|isasmbly|isnfs')
),
files AS (
    SELECT table_name, file_name, max(line_text) FILTER (line_no = 1) AS given,
        count(*) FILTER (is_data) AS data_lines
    FROM split_lines
    GROUP BY table_name, file_name
),
cleaned AS (
    SELECT *, [
        trim(x, ' ') FOR x IN string_split(lower(regexp_replace(given, '^\x{FEFF}', '')), '|')
    ] AS header_names
    FROM files JOIN expected USING (table_name)
)
SELECT table_name, file_name,
    CASE
        WHEN given = header THEN 'exact'
        WHEN header_names = string_split(header, '|') THEN 'cosmetic'
        WHEN list_sort(header_names) = list_sort(string_split(header, '|')) THEN 'reordered'
        ELSE 'unknown'
    END AS verdict,
    data_lines
FROM cleaned
