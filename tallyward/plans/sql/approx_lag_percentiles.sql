SELECT country_name, quarter_label, count(*) AS row_count, count(*) FILTER (is_late_reported) AS late_rows,
    list_sort(list(days_since_period_end))[(50 * count(*) + 99) // 100] AS lag_p50,
    list_sort(list(days_since_period_end))[(90 * count(*) + 99) // 100] AS lag_p90,
    list_sort(list(days_since_period_end))[(99 * count(*) + 99) // 100] AS lag_p99
FROM ${placed_rows} WHERE days_since_period_end IS NOT NULL GROUP BY ALL
