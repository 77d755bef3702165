WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS lines
    FROM (SELECT type, pos_site_id, price_substate_id FROM fact_trans)
    UNPIVOT (raw_value FOR column_name IN (type, pos_site_id, price_substate_id))
    WHERE trim(raw_value, ' ') <> ''
    GROUP BY ALL
)
SELECT *, first(raw_value) OVER same_code AS usual_value, first(lines) OVER same_code AS usual_lines
FROM spellings
WINDOW same_code AS (
    PARTITION BY column_name, lower(trim(raw_value, ' ')) ORDER BY lines DESC, raw_value DESC
)
QUALIFY raw_value <> usual_value
