-- The rows of impute_missing_values without the estimate.
WITH series AS (
    SELECT *, (12 * year(period_start) + month(period_start) + ascii(unit_uid[-1])) % 10 = 0 AS is_hidden
    FROM ${monthly_series} WHERE is_additive
), means AS (
    SELECT unit_uid, element_uid, avg(month_value) AS baseline FROM series WHERE NOT is_hidden
    GROUP BY ALL HAVING count(*) >= 6
)
SELECT unit_uid, element_uid, period_start, baseline, series.month_value AS actual
FROM means
JOIN ${fill_series_gaps} USING (unit_uid, element_uid)
LEFT JOIN series USING (unit_uid, element_uid, period_start)
WHERE is_filled OR is_hidden
