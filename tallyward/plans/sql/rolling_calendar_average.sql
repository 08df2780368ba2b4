SELECT unit_uid, element_uid, period_start, month_value,
    count(*) OVER recent AS months_used,
    avg(month_value) OVER recent AS rolling_3m_avg,
    CASE WHEN is_additive THEN
        sum(month_value) OVER (PARTITION BY unit_uid, element_uid, year(period_start) ORDER BY period_start)
    END AS year_to_date
FROM ${monthly_series}
WINDOW recent AS (PARTITION BY unit_uid, element_uid ORDER BY period_start RANGE INTERVAL 2 MONTH PRECEDING)
