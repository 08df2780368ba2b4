SELECT unit_uid, element_uid, period_start, month_value,
    count(*) OVER baseline AS baseline_count,
    avg(month_value) OVER baseline AS baseline_mean,
    CASE WHEN baseline_count > 1 AND min(month_value) OVER baseline = max(month_value) OVER baseline THEN 0
        ELSE stddev_samp(month_value) OVER baseline END AS baseline_stddev,
    coalesce(baseline_count >= 6 AND baseline_stddev > 0
        AND abs(month_value - baseline_mean) > 3 * baseline_stddev * (1 + 1e-12), false) AS is_anomaly
FROM ${monthly_series}
WINDOW baseline AS (
    PARTITION BY unit_uid, element_uid ORDER BY period_start
    RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
