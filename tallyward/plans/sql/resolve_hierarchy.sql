SELECT element_uid, period_code, unit_uid, country_uid, region_uid, district_uid, facility_uid,
    country_name, region_name, district_name, facility_name, facility_level
FROM ${valid_rows} LEFT JOIN ${unit_places} USING (unit_uid)
