WITH months AS (
    SELECT health_area, unit_uid, facility_name, period_start, bool_and(typed_value = 0) AS is_all_zero
    FROM ${fact_rows}
    WHERE health_area IS NOT NULL AND period_start IS NOT NULL AND typed_value IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT health_area, unit_uid, facility_name,
        date_diff('month', min(period_start), (SELECT max(period_start) FROM months)) + 1 - count(*) AS silent_months,
        count(*) FILTER (is_all_zero) AS zero_months
    FROM months GROUP BY health_area, unit_uid, facility_name
)
SELECT *, rank() OVER (PARTITION BY health_area ORDER BY silent_months + zero_months DESC)::INT AS weak_rank
FROM pairs QUALIFY weak_rank <= 5
