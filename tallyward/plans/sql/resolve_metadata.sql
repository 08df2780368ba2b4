SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value,
    element_name, value_type, combo_name, unit_name, unit_level, unit_path
FROM ${placed_rows}
LEFT JOIN (SELECT DISTINCT combo_uid, combo_name FROM option_combos) USING (combo_uid)
