WITH due AS (
    SELECT DISTINCT district_uid, unit_uid, period_start FROM ${unit_places} CROSS JOIN ${dim_period}
    WHERE unit_level = 4 AND district_uid IS NOT NULL AND period_start IS NOT NULL
)
SELECT district_uid, period_start, count(DISTINCT unit_uid) AS expected_facilities,
    count(DISTINCT unit_uid) FILTER (element_uid IS NOT NULL) AS reported_facilities,
    count(DISTINCT unit_uid) FILTER (days_since_period_end <= 60) AS on_time_facilities,
    100 * reported_facilities / expected_facilities AS reporting_rate_percent,
    100 * on_time_facilities / expected_facilities AS on_time_percent
FROM due LEFT JOIN ${dated_rows} USING (unit_uid, period_start)
GROUP BY district_uid, period_start
