-- The reports that audit_sample draws from.
SELECT *, count(*) OVER (PARTITION BY country_name, quarter_label) AS stratum_size
FROM (
    SELECT DISTINCT unit_uid, period_start, country_name, quarter_label FROM ${placed_rows}
    WHERE unit_level = 4 AND country_name IS NOT NULL AND period_start IS NOT NULL
)
