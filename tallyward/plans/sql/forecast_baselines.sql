-- The rows of forecast_district_volumes without the forecast.
WITH totals AS ${district_monthly_change},
due AS (
    SELECT district_uid, element_uid, arg_max(month_total, period_start) AS baseline,
        unnest(generate_series(DATE '2024-04-01', DATE '2024-09-01', INTERVAL 1 MONTH))::DATE AS target_month
    FROM totals WHERE period_start < DATE '2024-04-01' GROUP BY district_uid, element_uid HAVING count(*) >= 18
)
SELECT district_uid, element_uid, period_start, baseline, month_total AS actual
FROM (SELECT *, target_month AS period_start FROM due)
LEFT JOIN totals USING (district_uid, element_uid, period_start)
