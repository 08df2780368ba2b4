WITH points AS (
    SELECT *, date_diff('month', min(period_start) OVER (PARTITION BY unit_uid, element_uid), period_start) AS x
    FROM ${monthly_series}
)
SELECT unit_uid, element_uid, count(*) AS month_count, regr_slope(month_value, x) AS slope,
    regr_intercept(month_value, x) AS intercept,
    CASE WHEN min(month_value) < max(month_value) THEN regr_r2(month_value, x) END AS r_squared
FROM points GROUP BY ALL HAVING count(*) >= 12
