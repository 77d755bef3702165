SELECT *, row_count > 0 AS has_data
FROM (
    SELECT 'fact_trans' AS table_name, count(*) AS row_count FROM fact_trans
    UNION ALL SELECT 'fact_avgs', count(*) FROM fact_avgs
    UNION ALL SELECT 'hier_prod', count(*) FROM hier_prod
)
