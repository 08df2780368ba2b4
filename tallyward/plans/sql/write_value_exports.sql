SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, updated_at, country_name, year_month
FROM ${current_rows} SEMI JOIN option_combos USING (combo_uid) SEMI JOIN org_units USING (unit_uid)
WHERE is_known_element AND period_start IS NOT NULL
