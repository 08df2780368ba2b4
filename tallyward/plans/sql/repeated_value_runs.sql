WITH figures AS (
    SELECT unit_uid, element_uid, period_start, round(month_value, 6) AS repeated_value,
        period_start - to_months(
            row_number() OVER (PARTITION BY unit_uid, element_uid, round(month_value, 6)
                ORDER BY period_start)::INT) AS run
    FROM ${monthly_series} JOIN ${dim_data_element} USING (element_uid) WHERE value_type <> 'BOOLEAN'
)
SELECT unit_uid, element_uid, min(period_start) AS run_start, max(period_start) AS run_end,
    count(*)::INT AS run_months, repeated_value
FROM figures WHERE repeated_value <> 0
GROUP BY unit_uid, element_uid, repeated_value, run HAVING count(*) >= 4
