SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, element_name, combo_name,
    country_name, district_name, facility_name, typed_value, is_late_reported, program_uid, health_area, year_month
FROM ${fact_rows}
