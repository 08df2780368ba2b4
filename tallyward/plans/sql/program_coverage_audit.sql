WITH expected AS (
    SELECT country_name, element_uid, count(DISTINCT program_uid) AS programs FROM ${program_listings}
    WHERE country_name IS NOT NULL AND element_uid IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT country_name, element_uid, count(*) AS entries, count(DISTINCT unit_uid) AS units FROM ${resolve_hierarchy}
    WHERE country_name IS NOT NULL GROUP BY ALL
)
SELECT country_name, element_uid, coalesce(programs, 0) AS program_count, coalesce(entries, 0) AS row_count,
    coalesce(units, 0) AS unit_count,
    CASE WHEN entries IS NULL THEN 'never_reported' WHEN programs IS NULL THEN 'off_program' ELSE 'ok' END
        AS coverage_status
FROM expected FULL JOIN reported USING (country_name, element_uid)
