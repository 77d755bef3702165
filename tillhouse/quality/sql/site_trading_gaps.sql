WITH days AS (
    SELECT upper(trim(pos_site_id, ' ')) AS site, cal_date, count(*) AS lines,
        greatest(count(*) FILTER (line_id = 1), 1) AS orders
    FROM fact_trans JOIN fiscal_calendar USING (fscldt_id)
    WHERE site <> '' GROUP BY ALL
),
sites AS (
    SELECT site, min(cal_date) AS opened, max(cal_date) AS last_seen, count(*) AS trading_days,
        sum(lines) AS lines, sum(orders) AS orders
    FROM days GROUP BY ALL
),
silent AS (
    SELECT s.site, c.cal_date,
        c.cal_date - row_number() OVER (PARTITION BY s.site ORDER BY c.cal_date)::INT AS run
    FROM sites s
    JOIN fiscal_calendar c ON c.cal_date BETWEEN opened AND (SELECT max(cal_date) FROM days)
    ANTI JOIN days d ON d.site = s.site AND d.cal_date = c.cal_date
),
gaps AS (
    SELECT site, min(cal_date) AS first_day, max(cal_date) AS last_day,
        count(*)::INT AS missing_days
    FROM silent GROUP BY site, run
),
rated AS (
    SELECT *, first_day > last_seen AS still_open,
        last_seen - opened + 1 - if(still_open, 0, missing_days) AS other_days
    FROM gaps JOIN sites USING (site)
)
SELECT site AS pos_site_id, first_day, last_day, missing_days,
    missing_days * lines / other_days AS expected_lines, still_open
FROM rated
WHERE trading_days * pow(other_days / (other_days + missing_days), orders - 2) < 0.01
