WITH numbered AS (
    SELECT 'fact_avgs' AS table_name, row_number() OVER () AS row_no,
        [UNPACK(coalesce(COLUMNS(*)::VARCHAR, '<null>'))] AS cells
    FROM (SELECT * FROM fact_avgs ORDER BY ALL NULLS FIRST LIMIT 5)
    UNION ALL
    SELECT 'hier_prod', row_number() OVER (), [UNPACK(coalesce(COLUMNS(*)::VARCHAR, '<null>'))]
    FROM (SELECT * FROM hier_prod ORDER BY ALL NULLS FIRST LIMIT 5)
)
SELECT table_name, row_no::INTEGER AS row_no, array_to_string(cells, '|') AS row_text FROM numbered
