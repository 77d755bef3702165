WITH plan AS (
    SELECT styl_id, week_start, entry_id, price_substate_id AS planned_state,
        CASE WHEN regexp_full_match(
            selling_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        ) THEN try_cast(trim(selling_price) AS DECIMAL(18, 4)) END AS price
    FROM promo_calendar
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY styl_id, week_start)
),
gaps AS (
    SELECT pos_site_id, c.week_start, entry_id, price_substate_id, planned_state,
        dollars - units::DECIMAL(30, 4) * price AS gap,
        0.01 * (1 + abs(units::DECIMAL(30, 4))) AS allowance
    FROM trans t
    LEFT JOIN fiscal_calendar c ON strftime(c.cal_date, '%Y-%m-%d') = regexp_extract(
        dt, '^(.{10}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 1
    )
    LEFT JOIN plan p ON p.styl_id = t.styl_id AND p.week_start = c.week_start
    WHERE type = 'sale'
)
SELECT pos_site_id, week_start,
    CASE
        WHEN entry_id IS NULL THEN 'unplanned'
        WHEN gap IS NULL THEN 'unreadable'
        WHEN price_substate_id = 'STF' THEN 'staff'
        WHEN gap > allowance THEN 'overcharged'
        WHEN gap < -allowance THEN 'undercharged'
        WHEN price_substate_id IS DISTINCT FROM planned_state THEN 'wrong_state'
        ELSE 'ok'
    END AS verdict,
    count(*) AS lines, sum(gap)::DOUBLE AS gap_dollars
FROM gaps GROUP BY ALL
