SELECT nullif(lower(trim(stored_by, ' ')), '') AS account, count(DISTINCT stored_by) AS spelling_count,
    count(*) AS row_count, count(DISTINCT unit_uid) AS unit_count, count(*) FILTER (is_late_reported) AS late_rows,
    median(days_since_period_end) AS median_lag_days, max(updated_at) AS last_active
FROM ${dated_rows} GROUP BY ALL
