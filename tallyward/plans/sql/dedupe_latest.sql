SELECT element_uid, period_code, unit_uid, combo_uid, attribute_uid, raw_value, updated_at, row_count
FROM ${current_rows}
