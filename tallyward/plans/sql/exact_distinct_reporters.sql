-- The counts that approx_distinct_reporters estimates.
SELECT grouping(country_name, health_area, quarter_label) AS rolled_up, country_name, health_area, quarter_label,
    count(*) AS row_count, count(DISTINCT unit_uid) AS units, count(DISTINCT (unit_uid, element_uid)) AS series
FROM ${fact_rows} GROUP BY CUBE (country_name, health_area, quarter_label)
