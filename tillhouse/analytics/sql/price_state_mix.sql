WITH states AS (
    SELECT dept_id, fiscal_year, fiscal_period, price_substate_id,
        coalesce(sum(dollars), 0) AS paid, coalesce(sum(discount), 0) AS waived
    FROM trans WHERE type = 'sale' AND cal_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (paid, waived), paid::DOUBLE AS dollars, waived::DOUBLE AS discounts,
    waived::DOUBLE / nullif(paid + waived, 0)::DOUBLE AS discount_rate,
    paid::DOUBLE / nullif(
        sum(paid) OVER (PARTITION BY dept_id, fiscal_year, fiscal_period), 0
    )::DOUBLE AS dollar_share
FROM states
