WITH recounted AS (
    SELECT * REPLACE ((
        SELECT count(DISTINCT element_uid) FROM ${program_listings} listed
        WHERE listed.country_name = facility.country_name AND list_contains(facility.reported_set, element_uid)
    ) AS reported_count)
    FROM ${facility_completeness} facility
)
SELECT * REPLACE (
    (2000 * reported_count + expected_indicators) // nullif(2 * expected_indicators, 0) / 10 AS completeness_percent)
FROM recounted
