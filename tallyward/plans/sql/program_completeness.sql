WITH due AS (
    SELECT DISTINCT unit_uid, program_uid, period_start, element_uid
    FROM ${unit_places} JOIN ${program_listings} USING (country_name)
    CROSS JOIN ${dim_period}
    WHERE unit_level = 4 AND element_uid IS NOT NULL AND period_start IS NOT NULL
)
SELECT unit_uid, program_uid, period_start, count(*) AS expected_count, count(month_value) AS reported_count,
    coalesce(list(element_uid ORDER BY element_uid) FILTER (month_value IS NULL), []) AS missing_elements,
    100 * reported_count / expected_count AS completeness_percent
FROM due LEFT JOIN ${monthly_series} USING (unit_uid, element_uid, period_start)
GROUP BY unit_uid, program_uid, period_start
