-- Each unit with the uids and names of the ancestors on its path.
WITH units AS (
    SELECT DISTINCT unit_uid, unit_name, unit_level, unit_path, string_split(unit_path, '/') AS pieces FROM org_units
), named AS (
    SELECT DISTINCT unit_uid, unit_name, unit_level FROM org_units
)
SELECT u.unit_uid, u.unit_name, u.unit_level, u.unit_path,
    pieces[2] AS country_uid, pieces[3] AS region_uid, pieces[4] AS district_uid, pieces[5] AS facility_uid,
    c.unit_name AS country_name, r.unit_name AS region_name, d.unit_name AS district_name,
    coalesce(f.unit_name, u.unit_name) AS facility_name, coalesce(f.unit_level, u.unit_level) AS facility_level
FROM units u
LEFT JOIN named c ON c.unit_uid = pieces[2]
LEFT JOIN named r ON r.unit_uid = pieces[3]
LEFT JOIN named d ON d.unit_uid = pieces[4]
LEFT JOIN named f ON f.unit_uid = pieces[5]
