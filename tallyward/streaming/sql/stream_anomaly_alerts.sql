SELECT unit_uid, element_uid, period_start, month_value, baseline_mean, baseline_stddev,
    CASE WHEN month_value > baseline_mean THEN 'high' ELSE 'low' END AS direction
FROM ${detect_anomalies} WHERE is_anomaly
