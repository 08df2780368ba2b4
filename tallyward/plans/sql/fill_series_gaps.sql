WITH series AS ${monthly_series},
calendar AS (
    SELECT unit_uid, element_uid,
        unnest(generate_series(min(period_start), max(period_start), INTERVAL 1 MONTH))::DATE AS period_start
    FROM series GROUP BY unit_uid, element_uid
)
SELECT c.unit_uid, c.element_uid, c.period_start,
    a.month_value + coalesce((b.month_value - a.month_value) * date_diff('month', a.period_start, c.period_start)
        / nullif(date_diff('month', a.period_start, b.period_start), 0), 0) AS month_value,
    a.period_start < c.period_start AS is_filled
FROM calendar c
ASOF JOIN series a ON a.unit_uid = c.unit_uid AND a.element_uid = c.element_uid AND a.period_start <= c.period_start
ASOF JOIN series b ON b.unit_uid = c.unit_uid AND b.element_uid = c.element_uid AND b.period_start >= c.period_start
