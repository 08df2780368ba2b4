WITH means AS (
    SELECT unit_uid, element_uid, strftime(period_start, '%Y') AS year_label, avg(month_value) AS monthly_mean
    FROM ${monthly_series} WHERE is_additive GROUP BY ALL
), memberships AS (
    SELECT DISTINCT unit_uid, unnest(unit_groups).uid AS group_uid FROM org_units WHERE unit_level = 4
)
SELECT unit_uid, group_uid, element_uid, year_label, country_name, monthly_mean,
    count(*) OVER peers AS peer_count,
    median(monthly_mean) OVER peers AS peer_median,
    50 * (rank() OVER ordered - 1 + count(*) OVER ordered) / count(*) OVER peers AS peer_percentile
FROM means JOIN memberships USING (unit_uid) JOIN ${unit_places} USING (unit_uid)
WHERE group_uid IS NOT NULL AND country_name IS NOT NULL
WINDOW peers AS (PARTITION BY country_name, group_uid, element_uid, year_label),
    ordered AS (PARTITION BY country_name, group_uid, element_uid, year_label ORDER BY round(monthly_mean, 6))
