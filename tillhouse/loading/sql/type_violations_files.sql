WITH rules (table_name, column_name, place, is_int) AS (
    VALUES
        ('fact_trans', 'line_id', 2, true),
        ('fact_trans', 'sales_units', 9, false),
        ('fact_trans', 'sales_dollars', 10, false),
        ('fact_trans', 'discount_dollars', 11, false),
        ('fact_avgs', 'average_unit_standardcost', 3, false),
        ('fact_avgs', 'average_unit_landedcost', 4, false),
        ('hier_prod', 'issvc', 13, true),
        ('hier_prod', 'isasmbly', 14, true),
        ('hier_prod', 'isnfs', 15, true)
)
SELECT table_name, file_name, line_no, column_name, f[place] AS raw_value
FROM split_lines JOIN rules USING (table_name)
WHERE is_data AND len(f) = width AND raw_value <> '' AND NOT CASE
    WHEN is_int THEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *')
        AND try_cast(raw_value AS INTEGER) IS NOT NULL
    ELSE regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND try_cast(trim(raw_value) AS DECIMAL(18, 4)) IS NOT NULL
END
