SELECT table_name, f.fscldt_id, count(*) AS row_count, (
    SELECT cal_date FROM fiscal_calendar c
    WHERE c.fscldt_id = regexp_replace(f.fscldt_id, '[^0-9]', '', 'g')
) AS likely_date
FROM (
    SELECT 'fact_trans' AS table_name, fscldt_id FROM fact_trans
    UNION ALL
    SELECT 'fact_avgs', fscldt_id FROM fact_avgs
) f
ANTI JOIN fiscal_calendar USING (fscldt_id)
GROUP BY table_name, f.fscldt_id
