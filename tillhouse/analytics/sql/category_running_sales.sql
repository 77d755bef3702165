WITH booked AS (
    SELECT cat_id, fiscal_year, week_start, sum(dollars) AS net
    FROM trans WHERE cal_date IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT DISTINCT fiscal_year, week_start FROM fiscal_calendar
    WHERE week_start >= (SELECT min(week_start) FROM booked)
        AND week_start <= (SELECT max(week_start) FROM booked)
),
grid AS (
    SELECT cat_id, unnest((SELECT list(weeks) FROM weeks), recursive := true)
    FROM (SELECT DISTINCT cat_id FROM booked)
)
SELECT g.cat_id, g.fiscal_year, g.week_start,
    coalesce(sum(net) FILTER (b.week_start = g.week_start), 0)::DOUBLE AS net_dollars,
    coalesce(sum(net) FILTER (b.week_start >= g.week_start - 21), 0)::DOUBLE AS trailing_4_weeks,
    coalesce(sum(net) FILTER (b.fiscal_year = g.fiscal_year), 0)::DOUBLE AS year_to_date
FROM grid g
LEFT JOIN booked b ON b.cat_id IS NOT DISTINCT FROM g.cat_id AND b.week_start <= g.week_start
GROUP BY g.cat_id, g.fiscal_year, g.week_start
