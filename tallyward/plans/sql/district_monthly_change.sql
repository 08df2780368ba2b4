WITH totals AS (
    SELECT district_uid, element_uid, period_start, count(*) AS unit_count, sum(month_value) AS month_total
    FROM ${monthly_series} JOIN ${unit_places} USING (unit_uid)
    WHERE is_additive AND district_uid IS NOT NULL GROUP BY ALL
)
SELECT t.*, m.month_total AS prev_total, y.month_total AS year_ago_total,
    (t.month_total - m.month_total) / nullif(m.month_total, 0) * 100 AS mom_pct,
    (t.month_total - y.month_total) / nullif(y.month_total, 0) * 100 AS yoy_pct
FROM totals t
LEFT JOIN totals m ON m.district_uid = t.district_uid AND m.element_uid = t.element_uid
    AND m.period_start = t.period_start - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.district_uid = t.district_uid AND y.element_uid = t.element_uid
    AND y.period_start = t.period_start - INTERVAL 12 MONTH
