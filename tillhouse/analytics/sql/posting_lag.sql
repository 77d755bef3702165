WITH lags AS (
    SELECT pos_site_id, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS till_time,
        CASE WHEN strftime(till_time, '%Y-%m-%d %H:%M:%S') = dt AND year(till_time) > 0
            THEN cal_date - till_time::DATE END AS days_late
    FROM trans
)
SELECT pos_site_id,
    CASE
        WHEN days_late IS NULL THEN 'unknown'
        WHEN days_late < 0 THEN 'early'
        WHEN days_late = 0 THEN 'same_day'
        WHEN days_late <= 7 THEN 'within_week'
        ELSE 'later'
    END AS bucket,
    count(*) AS lines, max(days_late)::INTEGER AS max_lag_days
FROM lags
GROUP BY ALL
