WITH counted AS (
    SELECT 'fact_trans' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0"
        FROM fact_trans
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_avgs', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0"
        FROM fact_avgs
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'hier_prod', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS "\0"
        FROM hier_prod
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count,
    value[1] - value[2] AS null_count, value[2] - value[3] AS empty_count,
    value[3] < value[1] AS has_missing,
    bool_or(value[3] < value[1]) OVER (PARTITION BY table_name) AS table_has_missing
FROM counted
