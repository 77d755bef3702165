SELECT pos_site_id, till_time::DATE AS sale_date, hour(till_time)::INTEGER AS sale_hour,
    count(*) AS lines, count(*) FILTER (type = 'return') AS return_lines,
    sum(dollars)::DOUBLE AS net_dollars
FROM (SELECT *, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS till_time FROM trans)
WHERE strftime(till_time, '%Y-%m-%d %H:%M:%S') = dt AND year(till_time) > 0
GROUP BY ALL
